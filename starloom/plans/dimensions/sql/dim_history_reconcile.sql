WITH ours AS (${dim_customer_load}),
theirs AS (${dim_customer_dated_load}),
steps AS (
    SELECT *, lead(eff_dt, 1, DATE '9999-12-31') OVER (PARTITION BY cst_id ORDER BY eff_dt) AS end_dt
    FROM (SELECT cst_id, eff_dt FROM ours UNION SELECT cst_id, eff_dt FROM theirs)
),
compared AS (
    SELECT s.*, l.cst_id IS NOT NULL AS in_left, r.cst_id IS NOT NULL AS in_right,
        unnest(['only_left', 'only_right', 'cst_code', 'cst_nm', 'cst_lc_st_tp']) AS finding,
        unnest([NULL, NULL, l.cst_code, l.cst_nm, l.cst_lc_st_tp]) AS left_value,
        unnest([NULL, NULL, r.cst_code, r.cst_nm, r.cst_lc_st_tp]) AS right_value
    FROM steps s
    LEFT JOIN ours l ON l.cst_id = s.cst_id AND l.eff_dt <= s.eff_dt AND s.eff_dt < l.end_dt
    LEFT JOIN theirs r ON r.cst_id = s.cst_id AND r.eff_dt <= s.eff_dt AND s.eff_dt < r.end_dt
),
found AS (
    SELECT *, eff_dt IS DISTINCT FROM lag(end_dt) OVER alike AS opens
    FROM compared
    WHERE CASE finding
        WHEN 'only_left' THEN NOT in_right
        WHEN 'only_right' THEN NOT in_left
        ELSE in_left AND in_right AND left_value IS DISTINCT FROM right_value
    END
    WINDOW alike AS (PARTITION BY cst_id, finding, left_value, right_value ORDER BY eff_dt)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cst_id, finding ORDER BY eff_dt) AS run
    FROM found
)
SELECT cst_id, finding, left_value, right_value, min(eff_dt) AS eff_dt, max(end_dt) AS end_dt
FROM numbered
GROUP BY cst_id, finding, left_value, right_value, run
