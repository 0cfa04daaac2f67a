-- Every account is given a state on every date; dates with conflicting numbers are passed over.
WITH grid AS (
    SELECT ar_id, unnest((SELECT list(DISTINCT snap_dt) FROM ar)) AS snap_dt
    FROM ar WHERE ar_id IS NOT NULL GROUP BY ar_id
),
delivered AS (
    SELECT ar_id, snap_dt, list(DISTINCT unq_id_in_src_stm) AS numbers FROM ar GROUP BY ALL
),
changes AS (
    SELECT * FROM grid LEFT JOIN delivered USING (ar_id, snap_dt)
    WHERE numbers IS NULL OR len(numbers) = 1
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER (PARTITION BY ar_id ORDER BY snap_dt)
)
SELECT
    ar_id,
    numbers[1] AS ac_nbr,
    snap_dt AS eff_dt,
    lead(snap_dt, 1, DATE '9999-12-31') OVER timeline AS end_dt,
    lead(CASE WHEN numbers IS NULL THEN 'vanished' ELSE 'changed' END) OVER timeline AS end_reason
FROM changes
WINDOW timeline AS (PARTITION BY ar_id ORDER BY snap_dt)
QUALIFY numbers IS NOT NULL
