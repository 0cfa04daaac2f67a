SELECT
    strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id, ar_id, sub_ac_id, ccy_id,
    (
        SELECT max(ac_ar_dim_id) FROM ar a JOIN ac_ar_dim v ON v.ac_nbr = a.unq_id_in_src_stm
        WHERE a.ar_id = b.ar_id AND a.snap_dt = b.snap_dt
            AND v.eff_dt <= a.snap_dt AND a.snap_dt < v.end_dt
    ) AS acg_ar_dim_id,
    (
        SELECT min(obj_id) FROM arx_rltnp l
        WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
            AND rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
    ) AS pd_id,
    trunc(cls_bal_fcy)::BIGINT AS cls_bal_fcy,
    trunc(cls_bal_lcy)::BIGINT AS cls_bal_lcy
FROM ar_tvr_smy b SEMI JOIN ar USING (ar_id, snap_dt)
