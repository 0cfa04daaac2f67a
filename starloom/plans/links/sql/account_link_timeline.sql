WITH cuts AS (
    SELECT ar_id, eff_dt AS cut FROM arx_rltnp UNION SELECT ar_id, end_dt FROM arx_rltnp
),
states AS (
    SELECT c.ar_id, cut,
        min(obj_id) FILTER (rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')) AS pd_id,
        min(obj_id) FILTER (rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')) AS cst_id,
        min(obj_id) FILTER (rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')) AS ou_id
    FROM cuts c LEFT JOIN arx_rltnp l ON l.ar_id = c.ar_id AND eff_dt <= cut AND cut < end_dt
    WHERE cut IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY [pd_id, cst_id, ou_id] IS DISTINCT FROM
        lag([pd_id, cst_id, ou_id]) OVER (PARTITION BY ar_id ORDER BY cut)
)
SELECT
    ar_id, pd_id, cst_id, ou_id,
    cut AS eff_dt, lead(cut) OVER (PARTITION BY ar_id ORDER BY cut) AS end_dt
FROM changes
QUALIFY coalesce(pd_id, cst_id, ou_id) IS NOT NULL
