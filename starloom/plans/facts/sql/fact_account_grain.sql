SELECT
    strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id, ar_id, ccy_id,
    (
        SELECT min(obj_id) FROM arx_rltnp l
        WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
            AND rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
    ) AS pd_id,
    (
        SELECT min(obj_id) FROM arx_rltnp l
        WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
            AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
    ) AS cst_id,
    (
        SELECT min(obj_id) FROM arx_rltnp l
        WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
            AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
    ) AS ou_id,
    count(*) AS balance_rows,
    coalesce(sum(trunc(cls_bal_fcy)), 0)::BIGINT AS cls_bal_fcy,
    coalesce(sum(trunc(cls_bal_lcy)), 0)::BIGINT AS cls_bal_lcy
FROM ar_tvr_smy b SEMI JOIN ar USING (ar_id, snap_dt)
GROUP BY snap_dt, ar_id, ccy_id
