WITH counted AS (
    SELECT *, count(*) OVER same_key AS copies, count(DISTINCT content) OVER same_key AS contents
    FROM (${keyed_snapshot_rows})
    WINDOW same_key AS (PARTITION BY table_nm, snap_dt, id)
)
SELECT
    table_nm, snap_dt,
    count(*) AS row_count,
    count(*) FILTER (id IS NULL) AS null_key_rows,
    count(*) FILTER (ld_ts::DATE > snap_dt) AS late_rows,
    count(DISTINCT id) AS distinct_keys,
    count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
    count(DISTINCT id) FILTER (contents > 1) AS conflicting_keys,
    null_key_rows = 0 AND repeated_keys = 0 AS passed
FROM counted
GROUP BY table_nm, snap_dt
