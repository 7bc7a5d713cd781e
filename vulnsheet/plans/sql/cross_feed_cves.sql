WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
f AS (SELECT cve, list_sort(list(DISTINCT nfeed)) AS feeds FROM c GROUP BY cve HAVING count(DISTINCT nfeed) >= 2),
s AS (SELECT cve, min(sc) AS min_score, max(sc) AS max_score FROM (SELECT cve, unnest(v.CVSSScoreSets).BaseScore AS sc FROM c) GROUP BY cve)
SELECT f.cve, f.feeds, s.min_score, s.max_score FROM f LEFT JOIN s USING (cve)
