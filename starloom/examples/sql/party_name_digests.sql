SELECT ip_id, snap_dt, sha256(ip_nm) AS name_digest FROM ip
