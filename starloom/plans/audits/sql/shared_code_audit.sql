WITH coded (table_nm, snap_dt, code, id) AS (
    SELECT 'cst', snap_dt, unq_id_in_src_stm, cst_id FROM cst
    UNION ALL SELECT 'pd', snap_dt, unq_id_in_src_stm, pd_id FROM pd
    UNION ALL SELECT 'ou', snap_dt, ou_code, ou_id FROM ou
    UNION ALL SELECT 'ar', snap_dt, unq_id_in_src_stm, ar_id FROM ar
)
SELECT
    table_nm, snap_dt, code,
    count(DISTINCT id) AS id_count, min(id) AS least_id, max(id) AS greatest_id,
    min(snap_dt) OVER (PARTITION BY table_nm, code) AS first_shared_dt
FROM coded
WHERE code IS NOT NULL
GROUP BY table_nm, snap_dt, code
HAVING id_count > 1
