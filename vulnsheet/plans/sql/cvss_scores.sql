WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
s AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.CVSSScoreSets) AS s FROM e)
SELECT doc_id, doc_key, cve AS CVSSScoreSets_CVE, s.BaseScore AS CVSSScoreSets_BaseScore,
       s.TemporalScore AS CVSSScoreSets_TemporalScore, s.Vector AS CVSSScoreSets_Vector,
       s.ProductID AS CVSSScoreSets_ProductID
FROM s
