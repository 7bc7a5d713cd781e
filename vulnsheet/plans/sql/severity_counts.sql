WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
t AS (SELECT doc_id, cve, unnest(v.Threats) AS t FROM c)
SELECT doc_id, trim(t.Description.Value) AS severity, count(DISTINCT cve) AS cves
FROM t WHERE t.Type = 3 AND t.Description.Value IS NOT NULL GROUP BY ALL
