"""Text corpus preparation for language model training.

Provides filters (`toxicity`, `language`, `quality`, `licences`), near-duplicate detection and
nearest-neighbour search (`simhash`, `sketches`, `neighbours`), and training set construction
(`mixing`, `packing`, `token_files`). Each takes and returns DataFrames; `jobs` applies them to a
directory of tables. Nothing else in the library depends on this package.
"""
