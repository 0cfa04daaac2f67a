WITH used (column_nm, key_value) AS (
    SELECT 'ar_tvr_smy.ar_id', ar_id FROM ar_tvr_smy
    UNION ALL SELECT 'ar_tvr_smy.ccy_id', ccy_id FROM ar_tvr_smy
    UNION ALL SELECT 'arx_rltnp.obj_id', obj_id FROM arx_rltnp
    UNION ALL SELECT 'ipx_rltnp.obj_ip_id', obj_ip_id FROM ipx_rltnp
)
SELECT
    column_nm, key_value,
    count(*) AS est_rows,
    (sum(count(*)) OVER (PARTITION BY column_nm))::BIGINT AS total_rows
FROM used
WHERE key_value IS NOT NULL
GROUP BY column_nm, key_value
QUALIFY est_rows * 100 >= total_rows
