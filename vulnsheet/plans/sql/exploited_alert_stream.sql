WITH c AS (SELECT doc_id, feed, landed_at, upper(trim(v.CVE)) AS cve, v
           FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
t AS (SELECT doc_id, feed, landed_at, cve, unnest(v.Threats) AS t FROM c),
p AS (SELECT doc_id, feed, landed_at, cve, unnest(string_split(t.Description.Value, ';')) AS pair FROM t WHERE t.Type = 1),
ex AS (SELECT DISTINCT doc_id, feed, landed_at, cve FROM p
       WHERE strpos(pair, ':') > 0 AND lower(trim(split_part(pair, ':', 1))) = 'exploited'
         AND lower(trim(substr(pair, strpos(pair, ':') + 1))) = 'yes')
SELECT cve, doc_id, feed, landed_at FROM ex
QUALIFY row_number() OVER (PARTITION BY cve ORDER BY landed_at, doc_id) = 1
