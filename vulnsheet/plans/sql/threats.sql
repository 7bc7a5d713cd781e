WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
t AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.Threats) AS t FROM e)
SELECT doc_id, doc_key, cve AS Threats_CVE, t.Type AS Threats_Type, t.Description.Value AS Threats_Description_Value,
       t.DateSpecified AS Threats_DateSpecified, t.ProductID AS Threats_ProductID
FROM t
