WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
r AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.RevisionHistory) AS r FROM e)
SELECT doc_id, doc_key, cve AS RevisionHistory_CVE, r.Number AS RevisionHistory_Number,
       r.Date AS RevisionHistory_Date, r.Description.Value AS RevisionHistory_Description_Value
FROM r
