SELECT
    a.ar_id, a.unq_id_in_src_stm AS ac_nbr, p.pd_id, p.unq_id_in_src_stm AS pd_code,
    a.snap_dt AS eff_dt, DATE '9999-12-31' AS end_dt
FROM ar a
LEFT JOIN arx_rltnp l
    ON l.ar_id = a.ar_id AND l.eff_dt <= a.snap_dt AND a.snap_dt < l.end_dt
    AND l.rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
LEFT JOIN pd p ON p.pd_id = l.obj_id AND p.snap_dt = a.snap_dt
WHERE a.snap_dt = DATE '2022-09-30'
