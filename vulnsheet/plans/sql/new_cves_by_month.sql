WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
f AS (SELECT cve, min(strptime((split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))), '%Y-%b')) AS m FROM c GROUP BY cve)
SELECT strftime(m, '%Y-%b') AS month, count(*) AS new_cves FROM f WHERE m IS NOT NULL GROUP BY m
