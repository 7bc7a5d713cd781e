WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
g AS (SELECT cve, min(initial_release) AS first_release, count(DISTINCT nfeed) AS feeds, count(DISTINCT tracking_id) AS documents FROM c GROUP BY cve),
fd AS (SELECT c.cve, min(c.doc_id) AS first_doc_id FROM c JOIN g ON g.cve = c.cve AND c.initial_release = g.first_release GROUP BY c.cve),
ff AS (SELECT DISTINCT c.cve, c.nfeed AS first_feed FROM c JOIN fd ON fd.cve = c.cve AND fd.first_doc_id = c.doc_id)
SELECT g.cve, g.first_release, fd.first_doc_id, ff.first_feed, g.feeds, g.documents FROM g JOIN fd USING (cve) JOIN ff USING (cve)
