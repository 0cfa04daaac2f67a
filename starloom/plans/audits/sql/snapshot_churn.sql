WITH states AS (
    SELECT table_nm, snap_dt, id, list_sort(list(DISTINCT content)) AS state,
        min(snap_dt) OVER (PARTITION BY table_nm, id) AS first_dt
    FROM (${keyed_snapshot_rows})
    WHERE table_nm IN ('cst', 'ip', 'ar', 'ri')
    GROUP BY table_nm, snap_dt, id
),
calendar AS (
    SELECT table_nm, snap_dt, lag(snap_dt) OVER (PARTITION BY table_nm ORDER BY snap_dt) AS prev_dt
    FROM states GROUP BY table_nm, snap_dt
),
later AS (SELECT * FROM calendar JOIN states USING (table_nm, snap_dt) WHERE prev_dt IS NOT NULL),
earlier AS (
    SELECT c.*, id, state AS old_state
    FROM calendar c JOIN states s ON s.table_nm = c.table_nm AND s.snap_dt = c.prev_dt
)
SELECT
    table_nm, snap_dt, prev_dt,
    count(id) FILTER (old_state IS NULL) AS new_keys,
    count(id) FILTER (old_state IS NULL AND first_dt < snap_dt) AS returned_keys,
    count(id) FILTER (state IS NULL) AS vanished_keys,
    count(id) FILTER (state <> old_state) AS changed_keys,
    count(id) FILTER (state = old_state) AS unchanged_keys
FROM later FULL JOIN earlier USING (table_nm, snap_dt, prev_dt, id)
GROUP BY ALL
