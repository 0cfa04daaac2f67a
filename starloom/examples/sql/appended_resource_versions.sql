SELECT rsc_id, rsc_code, eff_dt, end_dt FROM (${resource_deltas})
