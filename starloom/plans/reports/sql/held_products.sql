SELECT DISTINCT snap_dt, cst_id, obj_id AS pd_id
FROM (${held_accounts}) JOIN arx_rltnp USING (ar_id)
WHERE rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT') AND obj_id IS NOT NULL
    AND eff_dt <= snap_dt AND snap_dt < end_dt
