WITH rated AS (
    SELECT sub_ac_id, snap_dt, ccy_id, cls_bal_fcy, cls_bal_lcy,
        cls_bal_lcy::DOUBLE / cls_bal_fcy::DOUBLE AS implied_rate
    FROM ar_tvr_smy
    WHERE ccy_id IS NOT NULL AND cls_bal_lcy IS NOT NULL AND abs(cls_bal_fcy) >= 100
)
SELECT *, median(implied_rate) OVER (PARTITION BY ccy_id, snap_dt) AS usual_rate
FROM rated
QUALIFY abs(implied_rate - usual_rate) > 0.01 * abs(usual_rate)
