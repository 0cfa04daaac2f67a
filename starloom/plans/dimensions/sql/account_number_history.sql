WITH delivered AS (
    SELECT DISTINCT ar_id, unq_id_in_src_stm AS ac_nbr, snap_dt
    FROM ar
),
accepted AS (
    SELECT * FROM delivered
    WHERE ar_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ar_id, snap_dt) = 1
),
changed AS (
    SELECT *, [ac_nbr] AS tracked FROM accepted
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY ar_id ORDER BY snap_dt)
)
SELECT
    ar_id, ac_nbr,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER (PARTITION BY ar_id ORDER BY snap_dt) AS end_dt
FROM changed
