WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v, unnest(range(len(Vulnerability))) AS vp FROM d),
t AS (SELECT doc_id, vp, v.CVE AS cve, unnest(v.Threats) AS t, unnest(range(len(v.Threats))) AS tp FROM e)
SELECT doc_id, CAST(vp AS INTEGER) AS vuln_position, CAST(tp AS INTEGER) AS threat_position, cve AS CVE,
       t.Type AS threat_type, t.Description.Value AS description,
       array_to_string(coalesce(t.ProductID, []), '; ') AS product_key
FROM t
