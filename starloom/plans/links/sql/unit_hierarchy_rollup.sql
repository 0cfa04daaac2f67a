WITH RECURSIVE units AS (SELECT DISTINCT ou_id FROM ou WHERE ou_id IS NOT NULL),
edges AS (
    SELECT DISTINCT sbj_ip_id AS child, obj_ip_id AS parent FROM ipx_rltnp
    WHERE rltnp_tp_id = sha256('CL|IP_X_IP_TP|PARENT') AND sbj_ip_id IN (SELECT * FROM units)
        AND eff_dt <= DATE '2022-09-30' AND DATE '2022-09-30' < end_dt
),
walks (ou_id, below, visited) AS (
    SELECT ou_id, ou_id, [ou_id] FROM units
    UNION ALL
    SELECT ou_id, child, list_append(visited, child)
    FROM walks JOIN edges ON parent = below
    WHERE NOT list_contains(visited, child)
),
subtrees AS (SELECT ou_id, below, min(len(visited)) - 1 AS distance FROM walks GROUP BY ALL),
placed AS (
    SELECT cls_bal_lcy,
        (
            SELECT min(obj_id) FROM arx_rltnp l
            WHERE l.ar_id = b.ar_id AND l.eff_dt <= b.snap_dt AND b.snap_dt < l.end_dt
                AND rltnp_tp_id = sha256('CL|AR_X_IP_TP|AR_X_OU')
        ) AS below
    FROM ar_tvr_smy b WHERE snap_dt = DATE '2022-09-30'
),
booked AS (SELECT below, sum(cls_bal_lcy) AS amount FROM placed GROUP BY below)
SELECT
    ou_id,
    count(*) AS subtree_units,
    max(distance)::INT AS height,
    coalesce(sum(amount) FILTER (below = ou_id), 0)::DECIMAL(38, 2) AS own_lcy,
    coalesce(sum(amount), 0)::DECIMAL(38, 2) AS subtree_lcy
FROM subtrees LEFT JOIN booked USING (below)
GROUP BY ou_id
