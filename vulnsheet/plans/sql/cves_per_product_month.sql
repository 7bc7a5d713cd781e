WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL), aff AS (SELECT DISTINCT nfeed AS feed, (split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))) AS month, cve, pid AS product_id FROM (
        SELECT nfeed, doc_key, cve, unnest(s.ProductID) AS pid FROM (SELECT nfeed, doc_key, cve, unnest(v.ProductStatuses) AS s FROM c) WHERE s.Type = 3)
      WHERE pid IS NOT NULL)
SELECT feed, month, product_id, count(*) AS cves FROM aff GROUP BY feed, month, product_id
