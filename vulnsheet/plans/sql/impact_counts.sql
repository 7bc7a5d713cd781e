WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
t AS (SELECT doc_key, cve, unnest(v.Threats) AS t FROM c)
SELECT (split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))) AS month, trim(t.Description.Value) AS impact, count(DISTINCT cve) AS cves
FROM t WHERE t.Type = 0 AND t.Description.Value IS NOT NULL GROUP BY ALL
