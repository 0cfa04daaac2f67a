WITH parties AS (
    SELECT ip_id, snap_dt, min(ip_nm) AS cst_nm
    FROM ip WHERE ip_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT [ip_nm]) = 1
)
SELECT cst_id, c.snap_dt, cst_tp_id, cst_nm
FROM cst c LEFT JOIN parties p ON ip_id = cst_id AND p.snap_dt = c.snap_dt
