WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
s AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.ProductStatuses) AS s FROM e)
SELECT doc_id, doc_key, cve AS ProductStatuses_CVE, s.Type AS ProductStatuses_Type,
       s.ProductID AS ProductStatuses_ProductID
FROM s
