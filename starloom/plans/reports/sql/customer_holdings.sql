-- Shares are whole numbers of 1e-16, so that their sums are exact.
WITH held AS (
    SELECT *,
        count(*) OVER (PARTITION BY snap_dt, ar_id) AS holders,
        (abs(balance * 100)::HUGEINT * 100_000_000_000_000 + holders // 2) // holders AS share
    FROM (${held_accounts})
),
ranges AS (SELECT snap_dt, cst_id, count(*) AS kinds FROM (${held_products}) GROUP BY ALL)
SELECT
    snap_dt, cst_id,
    count(*) AS accounts,
    count(*) FILTER (holders > 1) AS joint_accounts,
    coalesce(max(kinds), 0) AS products,
    (sum(if(balance > 0, share, 0)) || 'e-16')::DOUBLE AS deposit_lcy,
    (sum(if(balance < 0, share, 0)) || 'e-16')::DOUBLE AS debt_lcy
FROM held LEFT JOIN ranges USING (snap_dt, cst_id)
GROUP BY snap_dt, cst_id
