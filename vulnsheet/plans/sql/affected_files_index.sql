WITH e AS (SELECT doc_id, upper(trim(v.CVE)) AS cve, v FROM (SELECT doc_id, unnest(Vulnerability) AS v FROM advisory_docs)),
r AS (SELECT doc_id, cve, unnest(v.Remediations) AS r FROM e),
f AS (SELECT doc_id, cve, r.Description.Value AS upd, unnest(r.AffectedFiles).FileName AS fname FROM r)
SELECT fname AS file_name, coalesce(list_sort(list(DISTINCT cve) FILTER (WHERE cve IS NOT NULL)), []) AS cves,
       coalesce(list_sort(list(DISTINCT upd) FILTER (WHERE upd IS NOT NULL)), []) AS updates,
       count(DISTINCT doc_id) AS documents
FROM f WHERE fname IS NOT NULL GROUP BY fname
