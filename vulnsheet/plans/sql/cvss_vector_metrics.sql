WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
s AS (SELECT unnest(v.CVSSScoreSets).Vector AS vec FROM (SELECT unnest(Vulnerability) AS v FROM d)),
g AS (SELECT vec, count(*) AS score_sets FROM s WHERE vec IS NOT NULL GROUP BY vec),
p AS (SELECT vec, unnest(string_split(vec, '/')) AS part, unnest(range(len(string_split(vec, '/')))) AS i FROM g),
kv AS (SELECT vec, i, split_part(part, ':', 1) AS k, substr(part, strpos(part, ':') + 1) AS val, part FROM p WHERE strpos(part, ':') > 0),
ver AS (SELECT vec, val AS version FROM kv WHERE i = 0 AND part LIKE 'CVSS:%'),
met AS (SELECT vec, k, min_by(val, i) AS val FROM kv WHERE NOT (i = 0 AND part LIKE 'CVSS:%') GROUP BY vec, k)
SELECT g.vec AS vector, ver.version,
  max(CASE WHEN k = 'AV' THEN val END) AS AV, max(CASE WHEN k = 'AC' THEN val END) AS AC,
  max(CASE WHEN k = 'PR' THEN val END) AS PR, max(CASE WHEN k = 'UI' THEN val END) AS UI,
  max(CASE WHEN k = 'S' THEN val END) AS S, max(CASE WHEN k = 'C' THEN val END) AS C,
  max(CASE WHEN k = 'I' THEN val END) AS I, max(CASE WHEN k = 'A' THEN val END) AS A,
  max(CASE WHEN k = 'E' THEN val END) AS E, max(CASE WHEN k = 'RL' THEN val END) AS RL,
  max(CASE WHEN k = 'RC' THEN val END) AS RC, g.score_sets
FROM g LEFT JOIN ver USING (vec) LEFT JOIN met USING (vec) GROUP BY g.vec, ver.version, g.score_sets
