WITH links AS (
    SELECT * FROM arx_rltnp
    WHERE obj_id IS NOT NULL AND eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
),
held AS (
    SELECT h.obj_id AS cst_id, p.obj_id AS pd_id, count(*) OVER (PARTITION BY p.obj_id) AS holders
    FROM links h JOIN links p USING (ar_id)
    WHERE h.rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_CST')
        AND p.rltnp_tp_id = sha256('CL|AR_X_PD_TP|MASTER_PRODUCT')
    GROUP BY h.obj_id, p.obj_id
)
SELECT
    a.pd_id AS pd_id_a, b.pd_id AS pd_id_b,
    count(*) AS customers_both, a.holders AS customers_a, b.holders AS customers_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT cst_id) FROM held) / a.holders / b.holders AS lift
FROM held a JOIN held b ON a.cst_id = b.cst_id AND a.pd_id < b.pd_id
GROUP BY a.pd_id, b.pd_id, a.holders, b.holders
