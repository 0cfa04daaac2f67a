WITH asked AS (
    SELECT DISTINCT unq_id_in_src_stm AS ac_nbr, snap_dt FROM ar WHERE unq_id_in_src_stm IS NOT NULL
),
compared AS (
    SELECT *, eff_dt <= snap_dt AND snap_dt < end_dt AS is_valid
    FROM asked LEFT JOIN ac_ar_dim USING (ac_nbr)
)
SELECT
    ac_nbr, snap_dt,
    first(ac_ar_dim_id ORDER BY eff_dt DESC, ac_ar_dim_id DESC) FILTER (is_valid) AS ac_ar_dim_id,
    count(*) FILTER (is_valid) AS matches,
    CASE
        WHEN matches = 1 THEN 'found'
        WHEN matches > 1 THEN 'ambiguous'
        WHEN count(compared.ac_ar_dim_id) = 0 THEN 'unknown'
        ELSE 'not_valid'
    END AS outcome
FROM compared
GROUP BY ac_nbr, snap_dt
