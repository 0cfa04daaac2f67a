WITH pd_dim AS (${dim_product_load}),
cst_dim AS (${dim_customer_load}),
ou_dim AS (${dim_org_unit_load}),
ccy_dim AS (${dim_currency_load})
SELECT
    av.ac_ar_dim_id AS acg_ar_dim_id,
    trunc(cls_bal_fcy)::BIGINT AS cls_bal_fcy,
    trunc(cls_bal_lcy)::BIGINT AS cls_bal_lcy,
    strftime(b.snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id,
    cv.cst_id, yv.ccy_id, pv.pd_id, uv.ou_id
FROM ar_tvr_smy b
JOIN ar a ON a.ar_id = b.ar_id AND a.snap_dt = b.snap_dt
LEFT JOIN ac_ar_dim av
    ON av.ac_nbr = a.unq_id_in_src_stm AND av.eff_dt <= b.snap_dt AND b.snap_dt < av.end_dt
LEFT JOIN arx_rltnp pl
    ON pl.ar_id = b.ar_id AND pl.eff_dt <= b.snap_dt AND b.snap_dt < pl.end_dt
    AND pl.rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
LEFT JOIN pd p ON p.pd_id = pl.obj_id AND p.snap_dt = b.snap_dt
LEFT JOIN pd_dim pv
    ON pv.pd_code = p.unq_id_in_src_stm AND pv.eff_dt <= b.snap_dt AND b.snap_dt < pv.end_dt
LEFT JOIN arx_rltnp il
    ON il.ar_id = b.ar_id AND il.eff_dt <= b.snap_dt AND b.snap_dt < il.end_dt
    AND il.rltnp_tp_id IN (sha256('CL|AR_X_IP_TP|AR_X_CST'), sha256('CL|AR_X_IP_TP|AR_X_OU'))
LEFT JOIN cst c ON c.cst_id = il.obj_id AND c.snap_dt = b.snap_dt
LEFT JOIN cst_dim cv
    ON cv.cst_code = c.unq_id_in_src_stm AND cv.eff_dt <= b.snap_dt AND b.snap_dt < cv.end_dt
LEFT JOIN ou u ON u.ou_id = il.obj_id AND u.snap_dt = b.snap_dt
LEFT JOIN ou_dim uv ON uv.ou_code = u.ou_code AND uv.eff_dt <= b.snap_dt AND b.snap_dt < uv.end_dt
LEFT JOIN ccy_dim yv ON yv.ccy_id = b.ccy_id AND yv.eff_dt <= b.snap_dt AND b.snap_dt < yv.end_dt
