WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v, unnest(range(len(Vulnerability))) AS vp FROM d),
s AS (SELECT doc_id, vp, v.CVE AS cve, unnest(v.CVSSScoreSets) AS s, unnest(range(len(v.CVSSScoreSets))) AS sp FROM e)
SELECT doc_id, CAST(vp AS INTEGER) AS vuln_position, CAST(sp AS INTEGER) AS set_position, cve AS CVE,
       s.BaseScore AS BaseScore, array_to_string(coalesce(s.ProductID, []), '; ') AS product_key
FROM s
