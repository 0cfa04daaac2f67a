WITH on_time AS (SELECT * FROM ip WHERE ld_ts::DATE <= snap_dt),
loaded AS (WITH ip AS (SELECT * FROM on_time) SELECT * FROM (${party_name_history})),
repaired AS (${party_name_history})
SELECT
    ip_id,
    CASE WHEN r.end_dt IS NULL THEN l.ip_nm ELSE r.ip_nm END AS ip_nm,
    eff_dt,
    coalesce(r.end_dt, l.end_dt) AS end_dt,
    CASE
        WHEN l.end_dt IS NULL THEN 'added'
        WHEN r.end_dt IS NULL THEN 'removed'
        WHEN l.ip_nm IS DISTINCT FROM r.ip_nm OR l.end_dt <> r.end_dt THEN 'changed'
        ELSE 'kept'
    END AS action
FROM loaded l
FULL JOIN repaired r USING (ip_id, eff_dt)
