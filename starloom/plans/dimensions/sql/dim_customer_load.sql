WITH delivered AS (
    SELECT DISTINCT c.cst_id, c.snap_dt,
        c.unq_id_in_src_stm AS cst_code, p.ip_nm AS cst_nm, c.cst_tp_id AS cst_tp,
        c.cst_lcs_tp_id AS cst_lc_st_tp, u.ou_code AS prim_ou_code,
        CASE WHEN eff_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND eff_cst_dt >= '0001'
            THEN TRY_CAST(eff_cst_dt AS DATE) END AS eff_cst_date,
        CASE WHEN end_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND end_cst_dt >= '0001'
            THEN TRY_CAST(end_cst_dt AS DATE) END AS end_cst_date
    FROM cst c
    LEFT JOIN ip p ON p.ip_id = c.cst_id AND p.snap_dt = c.snap_dt
    LEFT JOIN ipx_rltnp l
        ON l.sbj_ip_id = p.ip_id AND l.rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
        AND l.eff_dt <= c.snap_dt AND c.snap_dt < l.end_dt
    LEFT JOIN ou u ON u.ou_id = l.obj_ip_id AND u.snap_dt = c.snap_dt
),
accepted AS (
    SELECT * FROM delivered
    WHERE cst_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cst_id, snap_dt) = 1
),
changed AS (
    SELECT *, [cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY snap_dt)
)
SELECT
    cst_id, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code, eff_cst_date, end_cst_date,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY cst_id ORDER BY snap_dt) AS end_dt
FROM changed
