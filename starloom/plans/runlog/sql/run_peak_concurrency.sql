-- The number of active runs can rise only when an hour or a run starts.
WITH spans AS (
    SELECT start_ts, coalesce(end_ts, last_seen_ts) AS stop_ts FROM (${run_outcomes})
),
hourly AS (
    SELECT *, unnest(range(date_trunc('hour', start_ts), stop_ts, INTERVAL 1 HOUR)) AS hour_start
    FROM spans WHERE start_ts < stop_ts
),
instants AS (SELECT DISTINCT hour_start, greatest(hour_start, start_ts) AS instant FROM hourly)
SELECT
    hour_start,
    count(*) AS active_runs,
    count(*) FILTER (start_ts <= instant AND instant < stop_ts) AS peak_runs,
    instant AS peak_ts
FROM instants JOIN hourly USING (hour_start)
GROUP BY hour_start, instant
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_runs DESC, instant) = 1
