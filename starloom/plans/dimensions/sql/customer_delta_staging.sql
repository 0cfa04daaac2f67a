WITH accepted AS (
    SELECT *, [cst_code, cst_tp, cst_lc_st_tp] AS tracked FROM (
        SELECT DISTINCT cst_id, snap_dt,
            unq_id_in_src_stm AS cst_code, cst_tp_id AS cst_tp, cst_lcs_tp_id AS cst_lc_st_tp
        FROM cst WHERE cst_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY cst_id, snap_dt) = 1
),
compared AS (
    SELECT *, lag(tracked) OVER (PARTITION BY cst_id ORDER BY snap_dt) AS baseline FROM accepted
)
SELECT
    cst_id, cst_code, cst_tp, cst_lc_st_tp, snap_dt AS eff_dt, DATE '9999-12-31' AS end_dt,
    CASE WHEN baseline IS NULL THEN 'I' ELSE 'U' END AS rec_ind
FROM compared
WHERE snap_dt = (SELECT max(snap_dt) FROM cst) AND tracked IS DISTINCT FROM baseline
