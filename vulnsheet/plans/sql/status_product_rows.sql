WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v FROM d),
s AS (SELECT doc_id, v.CVE AS cve, unnest(v.ProductStatuses) AS s FROM e),
p AS (SELECT s.*, x.pid, x.i FROM s LEFT JOIN LATERAL (
        SELECT unnest(s.s.ProductID) AS pid, unnest(range(len(s.s.ProductID))) AS i) x ON true)
SELECT doc_id, cve AS CVE, s.Type AS status_type, CAST(i AS INTEGER) AS position, pid AS product_id FROM p
