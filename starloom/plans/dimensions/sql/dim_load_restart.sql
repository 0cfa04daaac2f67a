WITH history AS (${account_number_history}),
earlier AS (SELECT * FROM history WHERE eff_dt < (SELECT max(snap_dt) FROM ar))
SELECT
    unnest(['before', 'stopped']) AS phase,
    count(*) AS versions,
    count(DISTINCT ar_id) AS open_versions
FROM earlier
UNION ALL
SELECT unnest(['restarted', 'repeated']), count(*), count(DISTINCT ar_id) FROM history
