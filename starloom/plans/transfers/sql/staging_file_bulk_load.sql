SELECT ip_id, ip_nm, snap_dt, ld_ts, coalesce(replace(ip_id, ' ', '') = '', true) AS rejected
FROM ip
