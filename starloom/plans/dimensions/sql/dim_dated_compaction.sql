WITH dated AS (
    SELECT *, [cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code] AS tracked
    FROM (${dim_customer_dated_load})
),
marked AS (
    SELECT *,
        tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cst_id ORDER BY eff_dt) AS differs
    FROM dated
),
numbered AS (
    SELECT *, sum(differs::INT) OVER (PARTITION BY cst_id ORDER BY eff_dt) AS stretch FROM marked
)
SELECT
    cst_id, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code,
    min(eff_dt) AS eff_dt, max(end_dt) AS end_dt, count(*) AS versions_merged
FROM numbered
GROUP BY cst_id, stretch, cst_code, cst_nm, cst_tp, cst_lc_st_tp, prim_ou_code
