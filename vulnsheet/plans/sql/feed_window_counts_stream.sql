WITH d AS (SELECT DISTINCT doc_id, lower(trim(feed)) AS feed, CAST(current_release AS DATE) AS day,
                  coalesce(len(Vulnerability), 0) AS n FROM advisory_docs)
SELECT feed, day, count(*) AS documents, CAST(sum(n) AS BIGINT) AS vulnerabilities FROM d GROUP BY feed, day
