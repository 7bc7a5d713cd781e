WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
s AS (SELECT DISTINCT nfeed AS feed, cve, score, pid AS product_id FROM (
        SELECT nfeed, cve, s.BaseScore AS score, unnest(s.ProductID) AS pid FROM (SELECT nfeed, cve, unnest(v.CVSSScoreSets) AS s FROM c))
      WHERE pid IS NOT NULL),
g AS (SELECT feed, product_id, max(score) AS max_score, count(DISTINCT cve) AS cves FROM s GROUP BY feed, product_id),
t AS (SELECT s.feed, s.product_id, min(s.cve) AS top_cve FROM s JOIN g USING (feed, product_id) WHERE s.score = g.max_score GROUP BY s.feed, s.product_id)
SELECT g.feed, g.product_id, g.max_score, t.top_cve, g.cves FROM g LEFT JOIN t USING (feed, product_id)
