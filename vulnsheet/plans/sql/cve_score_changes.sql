WITH v AS (SELECT DISTINCT tracking_id, doc_id, current_release FROM advisory_docs),
pairs AS (SELECT tracking_id, lag(doc_id) OVER (PARTITION BY tracking_id ORDER BY current_release, doc_id) AS from_doc_id, doc_id AS to_doc_id FROM v),
e AS (SELECT doc_id, upper(trim(v.CVE)) AS cve, v.CVSSScoreSets AS sets FROM (SELECT DISTINCT doc_id, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
s AS (SELECT doc_id, cve, max(x.b) AS score FROM e LEFT JOIN LATERAL (SELECT unnest(e.sets).BaseScore AS b) x ON true GROUP BY doc_id, cve)
SELECT p.tracking_id, p.from_doc_id, p.to_doc_id, o.cve, o.score AS old_score, n.score AS new_score
FROM pairs p JOIN s o ON o.doc_id = p.from_doc_id JOIN s n ON n.doc_id = p.to_doc_id AND n.cve = o.cve
WHERE p.from_doc_id IS NOT NULL AND o.score IS DISTINCT FROM n.score
