WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
a AS (SELECT DISTINCT doc_id, cve, pid FROM (SELECT doc_id, cve, unnest(s.ProductID) AS pid FROM (
        SELECT doc_id, cve, unnest(v.ProductStatuses) AS s FROM c) WHERE s.Type = 3) WHERE pid IS NOT NULL),
f AS (SELECT DISTINCT doc_id, cve, pid FROM (SELECT doc_id, cve, unnest(r.ProductID) AS pid FROM (
        SELECT doc_id, cve, unnest(v.Remediations) AS r FROM c) WHERE r.Type = 2))
SELECT a.doc_id, a.cve, a.pid AS product_id FROM a ANTI JOIN f ON f.doc_id = a.doc_id AND f.cve = a.cve AND f.pid = a.pid
