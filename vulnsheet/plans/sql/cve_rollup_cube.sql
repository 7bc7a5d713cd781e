WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1), c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
docs AS (SELECT lower(trim(feed)) AS feed, (split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))) AS month,
                coalesce((SELECT sum(coalesce(len(x.CVSSScoreSets), 0)) FROM (SELECT unnest(Vulnerability) AS x)), 0) AS n
         FROM d),
sets AS (SELECT 0 AS level, feed, month, sum(n) AS score_sets FROM docs GROUP BY feed, month
         UNION ALL SELECT 1, feed, NULL, sum(n) FROM docs GROUP BY feed
         UNION ALL SELECT 2, NULL, NULL, sum(n) FROM docs),
cv AS (SELECT DISTINCT nfeed AS feed, (split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))) AS month, cve FROM c),
cnt AS (SELECT 0 AS level, feed, month, count(DISTINCT cve) AS cves FROM cv GROUP BY feed, month
        UNION ALL SELECT 1, feed, NULL, count(DISTINCT cve) FROM cv GROUP BY feed
        UNION ALL SELECT 2, NULL, NULL, count(DISTINCT cve) FROM cv)
SELECT CAST(s.level AS INTEGER) AS level, s.feed, s.month, coalesce(c.cves, 0) AS cves, CAST(s.score_sets AS BIGINT) AS score_sets
FROM sets s LEFT JOIN cnt c ON c.level = s.level AND c.feed IS NOT DISTINCT FROM s.feed AND c.month IS NOT DISTINCT FROM s.month
