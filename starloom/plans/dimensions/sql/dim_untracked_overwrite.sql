WITH latest AS (
    SELECT cst_id,
        CASE WHEN eff_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND eff_cst_dt >= '0001'
            THEN TRY_CAST(eff_cst_dt AS DATE) END AS new_start,
        CASE WHEN end_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND end_cst_dt >= '0001'
            THEN TRY_CAST(end_cst_dt AS DATE) END AS new_end
    FROM cst
    QUALIFY row_number() OVER (
        PARTITION BY cst_id
        ORDER BY snap_dt DESC, ld_ts DESC, eff_cst_dt DESC NULLS LAST, end_cst_dt DESC NULLS LAST
    ) = 1
)
SELECT
    cst_id, eff_dt, end_dt,
    coalesce(new_start, v.eff_cst_date) AS eff_cst_date,
    coalesce(new_end, v.end_cst_date) AS end_cst_date,
    coalesce(new_start, v.eff_cst_date) IS DISTINCT FROM v.eff_cst_date
        OR coalesce(new_end, v.end_cst_date) IS DISTINCT FROM v.end_cst_date AS overwritten
FROM (${dim_customer_load}) v
LEFT JOIN latest USING (cst_id)
