SELECT run_id, coalesce(lag_days, 30) AS lag,
       strftime(CAST(requested_at AS DATE) - CAST(coalesce(lag_days, 30) AS INTEGER), '%Y-%b') AS release_key
FROM run_requests
