WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
n AS (SELECT doc_id, doc_key, v.CVE AS cve, unnest(v.Notes) AS n FROM e)
SELECT doc_id, doc_key, cve AS Notes_CVE, n.Title AS Notes_Title, n.Type AS Notes_Type, n.Ordinal AS Notes_Ordinal,
       n.Value AS Notes_Value
FROM n
