WITH delivered AS (
    SELECT DISTINCT cst_id, cst_tp_id, snap_dt,
        CASE WHEN snap_dt > DATE '2022-09-30' THEN cst_lcs_tp_id END AS cst_lcs_tp_id
    FROM cst
),
accepted AS (
    SELECT * FROM delivered
    WHERE cst_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cst_id, snap_dt) = 1
),
changed AS (
    SELECT *, [cst_tp_id, cst_lcs_tp_id] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY snap_dt)
)
SELECT
    cst_id, cst_tp_id, cst_lcs_tp_id,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY cst_id ORDER BY snap_dt) AS end_dt
FROM changed
