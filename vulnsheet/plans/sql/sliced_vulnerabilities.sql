WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v, unnest(range(len(Vulnerability))) AS position FROM d)
SELECT doc_id, doc_key, CAST(position AS INTEGER) AS position, v.CVE AS CVE, v.Ordinal AS Ordinal,
       v.Title.Value AS Title_Value
FROM e WHERE position IN (1, 2)
