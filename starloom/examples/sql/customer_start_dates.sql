SELECT
    cst_id, snap_dt,
    CASE
        WHEN eff_cst_dt SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}' AND eff_cst_dt >= '0001'
        THEN try_strptime(replace(eff_cst_dt, '-', ''), '%Y%m%d')::DATE
    END AS start_dt
FROM cst
