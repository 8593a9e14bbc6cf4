WITH slots AS (
    SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS slot, count(*) AS made,
        count(*) FILTER (status IS NULL OR status >= 500) AS failing, failing / made >= 0.5 AS down
    FROM call_log GROUP BY slot HAVING made >= 5
),
marked AS (
    SELECT *, coalesce(lag(down) OVER in_order AND slot - lag(slot) OVER in_order <= INTERVAL 60 MINUTES, false) AS joins
    FROM slots WINDOW in_order AS (ORDER BY slot)
)
SELECT min(slot) AS episode_start, max(slot) + INTERVAL 10 MINUTES AS episode_end, count(*) AS down_slots,
    sum(made)::BIGINT AS calls, sum(failing)::BIGINT AS errors
FROM (SELECT *, count(*) FILTER (NOT joins) OVER (ORDER BY slot) AS episode FROM marked WHERE down)
GROUP BY episode
