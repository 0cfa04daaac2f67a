WITH RECURSIVE edges AS (
    SELECT DISTINCT sbj_ip_id AS child, obj_ip_id AS parent FROM ipx_rltnp
    WHERE rltnp_tp_id = sha256('CL|IP_X_IP_TP|PARENT') AND sbj_ip_id <> obj_ip_id
        AND eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
),
parties (ip_id) AS (SELECT * FROM (SELECT child FROM edges UNION SELECT parent FROM edges)),
walks (ip_id, above, visited) AS (
    SELECT ip_id, ip_id, [ip_id] FROM parties
    UNION ALL
    SELECT ip_id, parent, list_append(visited, parent)
    FROM walks JOIN edges ON child = above
    WHERE NOT list_contains(visited, parent)
),
arrivals AS (SELECT * FROM walks WHERE above NOT IN (SELECT child FROM edges))
SELECT
    ip_id,
    first(above ORDER BY len(visited), above) AS root_id,
    (min(len(visited)) - 1)::INT AS depth,
    count(DISTINCT above) AS roots
FROM parties LEFT JOIN arrivals USING (ip_id)
GROUP BY ip_id
