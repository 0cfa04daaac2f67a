SELECT * FROM (${resource_deltas}) WHERE eff_dt = (SELECT max(snap_dt) FROM ri)
