WITH products AS (
    SELECT pd_id, snap_dt, min(unq_id_in_src_stm) AS pd_code
    FROM pd WHERE pd_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT [unq_id_in_src_stm]) = 1
)
SELECT a.*, pd_code
FROM (${accounts_with_one_number}) a
LEFT JOIN arx_rltnp l
    ON l.ar_id = a.ar_id AND eff_dt <= a.snap_dt AND a.snap_dt < end_dt
    AND rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
LEFT JOIN products p ON pd_id = obj_id AND p.snap_dt = a.snap_dt
