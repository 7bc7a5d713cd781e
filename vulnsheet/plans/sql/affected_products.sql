WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
docs AS (SELECT cve, count(DISTINCT doc_id) AS documents FROM c GROUP BY cve),
st AS (SELECT cve, unnest(v.ProductStatuses) AS s FROM c),
ids AS (SELECT DISTINCT cve, pid FROM (SELECT cve, unnest(s.ProductID) AS pid FROM st WHERE s.Type = 3) WHERE pid IS NOT NULL),
p AS (SELECT cve, list_sort(list(pid)) AS products FROM ids GROUP BY cve)
SELECT docs.cve, coalesce(p.products, []) AS products, documents FROM docs LEFT JOIN p USING (cve)
