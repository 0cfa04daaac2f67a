WITH calendar AS (SELECT DISTINCT snap_dt FROM ar_tvr_smy),
account_links AS (SELECT * FROM arx_rltnp JOIN calendar ON eff_dt <= snap_dt AND snap_dt < end_dt),
party_links AS (SELECT * FROM ipx_rltnp JOIN calendar ON eff_dt <= snap_dt AND snap_dt < end_dt),
used (check_nm, snap_dt, id) AS (
    SELECT 'balance_account', snap_dt, ar_id FROM ar_tvr_smy
    UNION ALL SELECT 'balance_currency', snap_dt, ccy_id FROM ar_tvr_smy
    UNION ALL SELECT 'customer_party', snap_dt, cst_id FROM cst
    UNION ALL SELECT 'customer_unit', snap_dt, obj_ip_id FROM party_links
        WHERE rltnp_tp_id = sha256('CL|IP_X_IP_TP|IP_X_OU')
    UNION ALL SELECT 'account_product', snap_dt, obj_id FROM account_links
        WHERE rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
    UNION ALL SELECT 'account_customer', snap_dt, obj_id FROM account_links
        WHERE rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
    UNION ALL SELECT 'account_unit', snap_dt, obj_id FROM account_links
        WHERE rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
),
known (check_nm, snap_dt, id) AS (
    SELECT 'balance_account', snap_dt, ar_id FROM ar
    UNION SELECT 'balance_currency', snap_dt, ccy_id FROM ccy
    UNION SELECT 'customer_party', snap_dt, ip_id FROM ip
    UNION SELECT 'customer_unit', snap_dt, ou_id FROM ou
    UNION SELECT 'account_product', snap_dt, pd_id FROM pd
    UNION SELECT 'account_customer', snap_dt, cst_id FROM cst
    UNION SELECT 'account_unit', snap_dt, ou_id FROM ou
),
checks AS (
    SELECT snap_dt,
        unnest([
            'balance_account', 'balance_currency', 'customer_party', 'customer_unit',
            'account_product', 'account_customer', 'account_unit'
        ]) AS check_nm
    FROM calendar
)
SELECT
    c.snap_dt, c.check_nm,
    count(u.check_nm) AS checked_rows,
    count(u.check_nm) FILTER (u.id IS NULL) AS null_rows,
    count(u.id) FILTER (k.id IS NULL) AS orphan_rows,
    count(DISTINCT u.id) FILTER (k.id IS NULL) AS orphan_ids
FROM checks c
LEFT JOIN used u ON u.check_nm = c.check_nm AND u.snap_dt = c.snap_dt
LEFT JOIN known k ON k.check_nm = u.check_nm AND k.snap_dt = u.snap_dt AND k.id = u.id
GROUP BY c.snap_dt, c.check_nm
