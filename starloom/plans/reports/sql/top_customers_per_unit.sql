WITH customers AS (
    SELECT snap_dt, cst_id, sum(balance) AS balance_lcy,
        (
            SELECT min(obj_ip_id) FROM ipx_rltnp
            WHERE sbj_ip_id = cst_id AND eff_dt <= snap_dt AND snap_dt < end_dt
                AND rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
        ) AS ou_id
    FROM (${held_accounts})
    GROUP BY snap_dt, cst_id
)
SELECT
    snap_dt, ou_id,
    (row_number() OVER (unit ORDER BY balance_lcy DESC, cst_id))::INT AS place,
    cst_id, balance_lcy,
    count(*) OVER unit AS unit_customers
FROM customers
WHERE ou_id IS NOT NULL
WINDOW unit AS (PARTITION BY snap_dt, ou_id)
QUALIFY place <= 10
