WITH spans AS (
    SELECT fetched_at - to_milliseconds(elapsed_ms) AS began, fetched_at AS ended FROM call_log WHERE elapsed_ms > 0
),
-- A peak is first reached when a call begins or when an hour does.
instants AS (
    SELECT began AS instant FROM spans
    UNION
    SELECT unnest(generate_series(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) FROM spans
)
SELECT date_trunc('hour', instant) AS hour_start, count(*) AS peak_calls, instant AS peak_at
FROM instants JOIN spans ON began <= instant AND instant < ended
GROUP BY instant
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_calls DESC, instant) = 1
