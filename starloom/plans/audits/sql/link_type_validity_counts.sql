WITH all_links AS (
    SELECT 'ipx_rltnp' AS table_nm, rltnp_tp_id, eff_dt, end_dt FROM ipx_rltnp
    UNION ALL
    SELECT 'arx_rltnp', rltnp_tp_id, eff_dt, end_dt FROM arx_rltnp
),
known (known_text) AS (
    VALUES
        ('CL|IP_X_IP_TP|IP_X_OU'),
        ('CL|IP_X_CL_TP|IP_X_LO_TP'),
        ('CL|AR_X_PD_TP|MASTER_PRODUCT'),
        ('CL|AR_X_IP_TP|AR_X_CST'),
        ('CL|AR_X_IP_TP|AR_X_OU')
)
SELECT
    table_nm,
    coalesce(known_text, 'OTHER') AS type_text,
    count(*) AS links,
    count(*) FILTER (eff_dt <= DATE '2022-09-30' AND end_dt > DATE '2022-09-30') AS valid_links,
    count(*) FILTER (DATE '2022-09-30' BETWEEN eff_dt AND end_dt) AS inclusive_links,
    count(*) FILTER (eff_dt <= DATE '2022-09-30' AND end_dt >= DATE '9999-12-31') AS open_links
FROM all_links LEFT JOIN known ON sha256(known_text) = rltnp_tp_id
GROUP BY ALL
