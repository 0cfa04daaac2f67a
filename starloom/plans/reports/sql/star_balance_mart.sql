SELECT
    rpt_dt_dim_id,
    CASE WHEN cst_id IS NOT NULL THEN 'customer' WHEN ou_id IS NOT NULL THEN 'unit' ELSE 'none' END
        AS side,
    cst_tp, cst_lc_st_tp,
    CASE WHEN cst_id IS NOT NULL THEN prim_ou_code ELSE ou_code END AS ou_code,
    pd_code, ccy_code,
    count(*) AS fact_rows,
    count(DISTINCT acg_ar_dim_id) AS accounts,
    count(DISTINCT cst_id) AS customers,
    coalesce(sum(cls_bal_lcy) FILTER (cls_bal_lcy > 0), 0)::DECIMAL(38, 0) AS deposit_lcy,
    coalesce(-sum(cls_bal_lcy) FILTER (cls_bal_lcy < 0), 0)::DECIMAL(38, 0) AS debt_lcy,
    coalesce(sum(cls_bal_fcy), 0)::DECIMAL(38, 0) AS balance_fcy
FROM (${described_balances})
GROUP BY ALL
