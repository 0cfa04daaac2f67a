WITH counting AS (
    SELECT cst_id, snap_dt, [unq_id_in_src_stm, cst_tp_id, cst_lcs_tp_id] AS tracked
    FROM cst WHERE cst_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cst_id, snap_dt
        ORDER BY ld_ts DESC, unq_id_in_src_stm DESC NULLS LAST, cst_tp_id DESC NULLS LAST,
            cst_lcs_tp_id DESC NULLS LAST
    ) = 1
),
changed AS (
    SELECT * FROM counting
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY snap_dt)
)
SELECT
    cst_id, tracked[1] AS cst_code, tracked[2] AS cst_tp, tracked[3] AS cst_lc_st_tp,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY cst_id ORDER BY snap_dt) AS end_dt
FROM changed
