SELECT ac_ar_dim_id, sha256(ac_nbr || '*' || eff_dt || '*' || end_dt) AS fingerprint
FROM (${account_versions_as_text})
