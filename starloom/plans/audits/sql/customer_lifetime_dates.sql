WITH parsed AS (
    SELECT *,
        CASE WHEN eff_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND eff_cst_dt >= '0001'
            THEN TRY_CAST(eff_cst_dt AS DATE) END AS eff_cst_date,
        CASE WHEN end_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND end_cst_dt >= '0001'
            THEN TRY_CAST(end_cst_dt AS DATE) END AS end_cst_date
    FROM cst
)
SELECT
    cst_id, snap_dt, eff_cst_date, end_cst_date,
    replace(eff_cst_date::VARCHAR, '-', '')::INT AS eff_date_key,
    replace(end_cst_date::VARCHAR, '-', '')::INT AS end_date_key,
    CASE
        WHEN eff_cst_dt IS NOT NULL AND eff_cst_date IS NULL THEN 'bad_start'
        WHEN end_cst_dt IS NOT NULL AND end_cst_date IS NULL THEN 'bad_end'
        WHEN eff_cst_dt IS NULL THEN 'missing_start'
        WHEN end_cst_date < eff_cst_date THEN 'inverted'
    END AS problem
FROM parsed
