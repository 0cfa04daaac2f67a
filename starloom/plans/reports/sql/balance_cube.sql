WITH placed AS (
    SELECT *,
        (
            SELECT min(obj_id) FROM arx_rltnp l
            WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
                AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
        ) AS ou_id,
        (
            SELECT min(obj_id) FROM arx_rltnp l
            WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
                AND rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
        ) AS pd_id
    FROM ar_tvr_smy b
)
SELECT
    snap_dt, grouping(ou_id, pd_id, ccy_id)::INT AS rolled_up, ou_id, pd_id, ccy_id,
    count(*) AS balance_rows,
    count(DISTINCT ar_id) AS accounts,
    coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS balance_lcy
FROM placed
GROUP BY snap_dt, CUBE (ou_id, pd_id, ccy_id)
