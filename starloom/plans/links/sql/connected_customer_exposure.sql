WITH RECURSIVE customers AS (
    SELECT DISTINCT cst_id FROM cst WHERE cst_id IS NOT NULL AND snap_dt = DATE '2022-09-30'
),
holdings AS (
    SELECT DISTINCT ar_id, cst_id FROM arx_rltnp JOIN customers ON cst_id = obj_id
    WHERE rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
        AND eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
),
ties AS (
    SELECT sbj_ip_id, obj_ip_id FROM ipx_rltnp
    WHERE rltnp_tp_id IN (sha256('CL|IP_X_IP_TP|PARENT'), sha256('CL|IP_X_IP_TP|RELATED'))
        AND eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
        AND sbj_ip_id IN (SELECT * FROM customers) AND obj_ip_id IN (SELECT * FROM customers)
),
edges (near, far) AS (
    SELECT * FROM (
        SELECT sbj_ip_id, obj_ip_id FROM ties
        UNION SELECT obj_ip_id, sbj_ip_id FROM ties
        UNION SELECT a.cst_id, b.cst_id FROM holdings a JOIN holdings b USING (ar_id)
    )
),
members (cst_id, group_id) USING KEY (cst_id) AS (
    SELECT cst_id, cst_id FROM customers
    UNION ALL
    SELECT far, min(news.group_id)
    FROM members news
    JOIN edges ON near = news.cst_id
    JOIN recurring.members known ON known.cst_id = far
    WHERE news.group_id < known.group_id
    GROUP BY far
),
balances AS (SELECT * FROM (${account_day_balances}) WHERE snap_dt = DATE '2022-09-30'),
totals AS (
    SELECT group_id, count(ar_id) AS accounts,
        sum(balance) FILTER (balance > 0) AS deposits, sum(-balance) FILTER (balance < 0) AS debts
    FROM (SELECT DISTINCT group_id, ar_id FROM members JOIN holdings USING (cst_id))
    LEFT JOIN balances USING (ar_id)
    GROUP BY group_id
)
SELECT
    cst_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(accounts, 0) AS group_accounts,
    coalesce(deposits, 0)::DECIMAL(38, 2) AS group_deposit_lcy,
    coalesce(debts, 0)::DECIMAL(38, 2) AS group_debt_lcy
FROM members LEFT JOIN totals USING (group_id)
