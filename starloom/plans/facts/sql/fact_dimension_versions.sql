SELECT * FROM (
    SELECT 'dim_org_unit_load', 'ou_dim', ou_id, eff_dt, end_dt FROM (${dim_org_unit_load})
    UNION ALL
    SELECT 'dim_currency_load', 'ccy_dim', ccy_id, eff_dt, end_dt FROM (${dim_currency_load})
    UNION ALL
    SELECT 'dim_product_load', 'pd_dim', pd_id, eff_dt, end_dt FROM (${dim_product_load})
    UNION ALL
    SELECT 'dim_customer_load', 'cst_dim', cst_id, eff_dt, end_dt FROM (${dim_customer_load})
) versions (job_nm, table_nm, id, eff_dt, end_dt)
