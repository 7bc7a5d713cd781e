WITH needed AS (
    SELECT lower(trim(feed)) AS feed_key, run_id, requested_at,
           strftime(requested_at::DATE - coalesce(lag_days, 30)::INT, '%Y-%b') AS release_key
    FROM run_requests)
SELECT f.feed, n.release_key, f.base_url || n.release_key AS url,
       count(DISTINCT n.run_id) AS requests, min(n.requested_at) AS first_requested
FROM needed n JOIN (SELECT DISTINCT feed, base_url FROM feeds) f ON lower(trim(f.feed)) = n.feed_key
WHERE NOT EXISTS (SELECT 1 FROM advisory_docs d
                  WHERE lower(trim(d.feed)) = n.feed_key AND lower(trim(d.doc_key)) = lower(n.release_key))
GROUP BY ALL
