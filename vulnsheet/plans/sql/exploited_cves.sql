WITH c AS (SELECT doc_id, feed, lower(trim(feed)) AS nfeed, doc_key, tracking_id, initial_release, current_release, upper(trim(v.CVE)) AS cve, v
        FROM (SELECT *, unnest(Vulnerability) AS v FROM advisory_docs) WHERE v.CVE IS NOT NULL),
t AS (SELECT doc_id, nfeed, current_release, cve, unnest(v.Threats) AS t FROM c),
p AS (SELECT doc_id, nfeed, current_release, cve, unnest(string_split(t.Description.Value, ';')) AS pair FROM t WHERE t.Type = 1),
ex AS (SELECT DISTINCT doc_id, nfeed, current_release, cve FROM p
       WHERE strpos(pair, ':') > 0 AND lower(trim(split_part(pair, ':', 1))) = 'exploited'
         AND lower(trim(substr(pair, strpos(pair, ':') + 1))) = 'yes'),
g AS (SELECT cve, min(current_release) AS first_release, count(DISTINCT nfeed) AS feeds FROM ex GROUP BY cve),
s AS (SELECT cve, max(sc) AS max_score FROM (SELECT cve, unnest(v.CVSSScoreSets).BaseScore AS sc FROM c) GROUP BY cve)
SELECT g.cve, g.first_release, g.feeds, s.max_score FROM g LEFT JOIN s USING (cve)
