WITH calendar AS (
    SELECT snap_dt, lag(snap_dt) OVER (ORDER BY snap_dt) AS prev_dt FROM cst GROUP BY snap_dt
),
statuses AS (
    SELECT cst_id, snap_dt, first(cst_lcs_tp_id ORDER BY ld_ts DESC, cst_lcs_tp_id DESC) AS status
    FROM cst WHERE cst_lcs_tp_id IS NOT NULL GROUP BY ALL
)
SELECT
    c.snap_dt, earlier.status AS from_status, later.status AS to_status, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY c.snap_dt, earlier.status) AS share
FROM calendar c
JOIN statuses later ON later.snap_dt = c.snap_dt
JOIN statuses earlier ON earlier.snap_dt = c.prev_dt AND earlier.cst_id = later.cst_id
GROUP BY c.snap_dt, earlier.status, later.status
