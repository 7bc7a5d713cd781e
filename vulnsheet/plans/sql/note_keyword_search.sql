WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v, unnest(range(len(Vulnerability))) AS pos FROM d),
n AS (SELECT doc_id, pos, v.CVE AS cve, v.Title.Value AS title, unnest(v.Notes) AS n, unnest(range(len(v.Notes))) AS np FROM e),
m AS (SELECT *, CAST((length(lower(n.Value)) - length(replace(lower(n.Value), 'use after free', ''))) / 14 AS INTEGER) AS mentions FROM n)
SELECT doc_id, CAST(pos AS INTEGER) AS position, CAST(np AS INTEGER) AS note_position, cve, title, mentions FROM m WHERE mentions > 0
