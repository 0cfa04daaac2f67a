SELECT DISTINCT snap_dt, ar_id, obj_id AS cst_id, balance
FROM (${account_day_balances}) JOIN arx_rltnp USING (ar_id)
WHERE rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST') AND obj_id IS NOT NULL
    AND eff_dt <= snap_dt AND snap_dt < end_dt
