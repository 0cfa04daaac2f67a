WITH customers AS (
    SELECT cst_id, snap_dt, min(unq_id_in_src_stm) AS cst_code
    FROM cst WHERE cst_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT [unq_id_in_src_stm]) = 1
),
units AS (
    SELECT ou_id, snap_dt, min(ou_code) AS ou_code
    FROM ou WHERE ou_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT [ou_code]) = 1
)
SELECT a.*, cst_code, ou_code
FROM (${accounts_with_one_number}) a
LEFT JOIN arx_rltnp l
    ON l.ar_id = a.ar_id AND eff_dt <= a.snap_dt AND a.snap_dt < end_dt
    AND rltnp_tp_id IN (sha256('CL|AR_X_IP_TP|AR_X_CST'), sha256('CL|AR_X_IP_TP|AR_X_OU'))
LEFT JOIN customers c ON cst_id = obj_id AND c.snap_dt = a.snap_dt
LEFT JOIN units u ON ou_id = obj_id AND u.snap_dt = a.snap_dt
