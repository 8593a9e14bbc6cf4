SELECT * FROM built_gold
