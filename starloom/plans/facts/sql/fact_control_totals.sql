WITH balances AS (
    SELECT *,
        NOT EXISTS (SELECT 1 FROM ar WHERE ar.ar_id = b.ar_id AND ar.snap_dt = b.snap_dt) AS orphan
    FROM ar_tvr_smy b
),
delivered AS (
    SELECT
        strftime(snap_dt, '%Y%m%d')::INT AS rpt_dt_dim_id,
        count(*) AS source_rows,
        coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS source_lcy,
        count(*) FILTER (orphan) AS orphan_rows,
        coalesce(sum(cls_bal_lcy) FILTER (orphan), 0)::DECIMAL(38, 2) AS orphan_lcy,
        coalesce(sum(cls_bal_lcy - trunc(cls_bal_lcy)) FILTER (NOT orphan), 0)::DECIMAL(38, 2)
            AS fraction_lcy
    FROM balances GROUP BY snap_dt
),
fact AS (SELECT *, true AS loaded FROM (${fact_balance_load}))
SELECT
    delivered.*,
    count(loaded) AS fact_rows,
    coalesce(sum(cls_bal_lcy), 0)::DECIMAL(38, 2) AS fact_lcy,
    (fact_lcy + orphan_lcy + fraction_lcy - source_lcy)::DECIMAL(38, 2) AS overcount_lcy,
    count(loaded) FILTER (acg_ar_dim_id IS NULL) AS no_account_rows,
    count(loaded) FILTER (pd_id IS NULL) AS no_product_rows,
    count(loaded) FILTER (ccy_id IS NULL) AS no_currency_rows,
    count(loaded) FILTER (cst_id IS NULL AND ou_id IS NULL) AS no_party_rows
FROM delivered LEFT JOIN fact USING (rpt_dt_dim_id)
GROUP BY 1, 2, 3, 4, 5, 6
