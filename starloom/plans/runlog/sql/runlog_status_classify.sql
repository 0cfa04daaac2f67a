SELECT
    seq, status, status_code,
    status_code IS NOT NULL AS logged,
    coalesce(status_code <> 0, false) AS finished,
    strftime(start_ts, '%Y-%m-%d %H:%M:%S') AS start_text,
    strftime(seen_ts, '%Y-%m-%d %H:%M:%S') AS seen_text
FROM (${coded_observations})
