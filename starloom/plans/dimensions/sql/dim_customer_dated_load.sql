WITH delivered AS (
    SELECT DISTINCT c.cst_id, c.snap_dt,
        c.unq_id_in_src_stm AS cst_code, p.ip_nm AS cst_nm, c.cst_tp,
        c.cst_lcs_tp_id AS cst_lc_st_tp, u.ou_id AS prim_ou_code,
        c.snap_dt AS eff_cst_dt, DATE '9999-12-31' AS end_cst_dt
    FROM cst c
    LEFT JOIN ip p ON p.ip_id = c.cst_id AND p.snap_dt = c.snap_dt
    LEFT JOIN ipx_rltnp l
        ON l.sbj_ip_id = p.ip_id AND l.rltnp_tp_id = sha256('CL|IP_X_CL_TP|IP_X_LO_TP')
        AND l.eff_dt <= c.snap_dt AND c.snap_dt < l.end_dt
    LEFT JOIN ou u ON u.ou_id = l.obj_ip_id AND u.snap_dt = c.snap_dt
),
accepted AS (
    SELECT * FROM delivered
    WHERE cst_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cst_id, snap_dt) = 1
)
SELECT
    cst_id, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code, eff_cst_dt, end_cst_dt,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY cst_id ORDER BY snap_dt) AS end_dt
FROM accepted
