WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
r AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.Remediations) AS r FROM e),
p AS (SELECT r.*, x.pid FROM r LEFT JOIN LATERAL (SELECT unnest(r.r.ProductID) AS pid) x ON true)
SELECT DISTINCT doc_id, doc_key, cve AS Remediations_CVE, r.Type AS Remediations_Type,
       r.SubType AS Remediations_SubType, r.Description.Value AS Remediations_Description_Value,
       r.URL AS Remediations_URL, r.Supercedence AS Remediations_Supercedence, r.FixedBuild AS Remediations_FixedBuild,
       r.RestartRequired.Value AS Remediations_RestartRequired_Value, pid AS Remediations_ProductID
FROM p
