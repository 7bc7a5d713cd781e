WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v FROM d),
refs AS (
  SELECT doc_id, 'score' AS source, unnest(s.ProductID) AS pid FROM (SELECT doc_id, unnest(v.CVSSScoreSets) AS s FROM e)
  UNION ALL SELECT doc_id, 'status', unnest(s.ProductID) FROM (SELECT doc_id, unnest(v.ProductStatuses) AS s FROM e)
  UNION ALL SELECT doc_id, 'threat', unnest(s.ProductID) FROM (SELECT doc_id, unnest(v.Threats) AS s FROM e)
  UNION ALL SELECT doc_id, 'remediation', unnest(s.ProductID) FROM (SELECT doc_id, unnest(v.Remediations) AS s FROM e)),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, unnest(b.Items) AS f FROM b),
defs AS (SELECT DISTINCT doc_id, i.ProductID AS pid FROM (SELECT doc_id, unnest(f.Items) AS i FROM f) WHERE i.ProductID IS NOT NULL)
SELECT r.doc_id, r.source, r.pid AS product_id, count(*) AS refs
FROM refs r WHERE r.pid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM defs x WHERE x.doc_id = r.doc_id AND x.pid = r.pid)
GROUP BY r.doc_id, r.source, r.pid
