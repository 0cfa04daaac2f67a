WITH fact AS (
    SELECT *, strptime(rpt_dt_dim_id::VARCHAR, '%Y%m%d')::DATE AS d FROM (${fact_balance_load})
)
SELECT
    f.* EXCLUDE (d), c.cst_tp, c.cst_lc_st_tp, c.prim_ou_code, y.ccy_code, p.pd_code, u.ou_code,
    c.eff_dt AS cst_eff_dt, y.eff_dt AS ccy_eff_dt, p.eff_dt AS pd_eff_dt, u.eff_dt AS ou_eff_dt
FROM fact f
LEFT JOIN (${dim_customer_load}) c ON c.cst_id = f.cst_id AND c.eff_dt <= d AND d < c.end_dt
LEFT JOIN (${dim_currency_load}) y ON y.ccy_id = f.ccy_id AND y.eff_dt <= d AND d < y.end_dt
LEFT JOIN (${dim_product_load}) p ON p.pd_id = f.pd_id AND p.eff_dt <= d AND d < p.end_dt
LEFT JOIN (${dim_org_unit_load}) u ON u.ou_id = f.ou_id AND u.eff_dt <= d AND d < u.end_dt
