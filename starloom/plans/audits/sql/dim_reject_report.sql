WITH delivered (job_nm, snap_dt, id, content) AS (
    SELECT 'dim_org_unit_load', snap_dt, ou_id, [ou_code, src_stm_id] FROM ou
    UNION ALL SELECT 'dim_org_unit_dated_load', snap_dt, ou_id, [org_code, src_stm_id] FROM ou
    UNION ALL SELECT 'dim_currency_load', snap_dt, ccy_id, [ccy_code, src_stm_id] FROM ccy
    UNION ALL SELECT 'dim_currency_dated_load', snap_dt, ccy_id, [ccy_code, src_stm_id] FROM ccy
    UNION ALL SELECT 'dim_product_load', snap_dt, pd_id, [unq_id_in_src_stm, src_stm_id] FROM pd
    UNION ALL SELECT 'dim_resource_load', snap_dt, ri_id, [unq_id_in_src_stm] FROM ri
    UNION ALL
    SELECT 'dim_customer_dated_load', snap_dt, cst_id, [unq_id_in_src_stm, cst_tp, cst_lcs_tp_id]
    FROM cst
    UNION ALL
    SELECT 'dim_customer_load', snap_dt, cst_id,
        [unq_id_in_src_stm, cst_tp_id, cst_lcs_tp_id] || [
            CASE WHEN t SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND t >= '0001'
                THEN TRY_CAST(t AS DATE)::VARCHAR END
            FOR t IN [eff_cst_dt, end_cst_dt]
        ]
    FROM cst
),
parties AS (
    SELECT *,
        unnest(['dim_customer_load', 'dim_customer_dated_load']) AS job_nm,
        unnest(['CL|IP_X_IP_TP|IP_X_OU', 'CL|IP_X_CL_TP|IP_X_LO_TP']) AS link_type
    FROM ip
),
joined AS (
    SELECT job_nm, p.snap_dt, ip_id AS id,
        count(DISTINCT [ip_nm]) AS name_count,
        count(DISTINCT [if(job_nm = 'dim_customer_load', ou_code, ou_id)]) AS unit_count
    FROM parties p
    LEFT JOIN ipx_rltnp l
        ON sbj_ip_id = ip_id AND rltnp_tp_id = sha256(link_type)
        AND eff_dt <= p.snap_dt AND p.snap_dt < end_dt
    LEFT JOIN ou u ON ou_id = obj_ip_id AND u.snap_dt = p.snap_dt
    GROUP BY ALL
),
assessed AS (
    SELECT job_nm, snap_dt, id,
        CASE
            WHEN id IS NULL THEN 'null_key'
            WHEN count(DISTINCT content) OVER (PARTITION BY job_nm, snap_dt, id) > 1
                THEN 'conflicting_rows'
            WHEN name_count > 1 THEN 'conflicting_names'
            WHEN unit_count > 1 THEN 'conflicting_units'
        END AS reason
    FROM delivered LEFT JOIN joined USING (job_nm, snap_dt, id)
)
SELECT job_nm, snap_dt, reason, count(*) AS rejected_rows, count(DISTINCT id) AS rejected_keys
FROM assessed
WHERE reason IS NOT NULL
GROUP BY ALL
