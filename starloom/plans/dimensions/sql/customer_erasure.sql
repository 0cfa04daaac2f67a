WITH former AS (
    SELECT cst_id FROM (
        FROM cst WHERE cst_id IS NOT NULL AND snap_dt <= DATE '2022-09-30'
        QUALIFY snap_dt = max(snap_dt) OVER (PARTITION BY cst_id)
    )
    GROUP BY cst_id
    HAVING bool_and(cst_lcs_tp_id IS NOT DISTINCT FROM 'CLOSED')
),
-- From here on, the former customers have no name after the day of the erasure.
ip AS (
    SELECT * REPLACE (
        if(snap_dt > DATE '2022-09-30' AND ip_id IN (FROM former), NULL, ip_nm) AS ip_nm
    )
    FROM ip
),
versions AS (
    SELECT 'dim_customer_load' AS job_nm, * FROM (${dim_customer_load})
    UNION ALL BY NAME
    SELECT 'dim_customer_dated_load' AS job_nm, * FROM (${dim_customer_dated_load})
),
-- Losing the name is no change, since the open version has lost it too.
kept AS (
    SELECT *, cst_id IN (FROM former) AS erased,
        [cst_code, cst_tp, cst_lc_st_tp, prim_ou_code] AS rest
    FROM versions
    QUALIFY rest IS DISTINCT FROM lag(rest) OVER (PARTITION BY job_nm, cst_id ORDER BY eff_dt)
        OR job_nm = 'dim_customer_dated_load' OR eff_dt <= DATE '2022-09-30'
        OR cst_id NOT IN (FROM former)
)
SELECT
    job_nm, cst_id, cst_code, if(erased, NULL, cst_nm) AS cst_nm, cst_tp, cst_lc_st_tp,
    prim_ou_code, eff_dt,
    lead(eff_dt, 1, DATE '9999-12-31') OVER (PARTITION BY job_nm, cst_id ORDER BY eff_dt) AS end_dt,
    erased
FROM kept
