WITH v AS (SELECT DISTINCT tracking_id, doc_id, current_release FROM advisory_docs),
pairs AS (SELECT tracking_id, lag(doc_id) OVER (PARTITION BY tracking_id ORDER BY current_release, doc_id) AS from_doc_id, doc_id AS to_doc_id FROM v),
dc AS (SELECT DISTINCT doc_id, upper(trim(x)) AS cve FROM (SELECT doc_id, unnest(Vulnerability).CVE AS x FROM advisory_docs) WHERE x IS NOT NULL),
p AS (SELECT * FROM pairs WHERE from_doc_id IS NOT NULL)
SELECT p.tracking_id, p.from_doc_id, p.to_doc_id, t.cve, 'added' AS change FROM p JOIN dc t ON t.doc_id = p.to_doc_id
  WHERE NOT EXISTS (SELECT 1 FROM dc f WHERE f.doc_id = p.from_doc_id AND f.cve = t.cve)
UNION ALL
SELECT p.tracking_id, p.from_doc_id, p.to_doc_id, f.cve, 'removed' FROM p JOIN dc f ON f.doc_id = p.from_doc_id
  WHERE NOT EXISTS (SELECT 1 FROM dc t WHERE t.doc_id = p.to_doc_id AND t.cve = f.cve)
