WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, unnest(Vulnerability) AS v FROM d),
per AS (SELECT doc_id, count(*) AS n,
          count(*) FILTER (WHERE v.Notes IS NULL OR v.ProductStatuses IS NULL OR v.Threats IS NULL
                           OR v.CVSSScoreSets IS NULL OR v.Remediations IS NULL OR v.RevisionHistory IS NULL) AS missing,
          count(*) FILTER (WHERE v.CVE IS NULL) AS nulls
        FROM e GROUP BY doc_id),
sets AS (SELECT doc_id, count(*) FILTER (WHERE s IS NULL OR s.ProductID IS NULL OR len(s.ProductID) = 0) AS unscored
         FROM (SELECT doc_id, unnest(v.CVSSScoreSets) AS s FROM e) GROUP BY doc_id),
rep AS (SELECT doc_id, count(*) AS repeated FROM (
          SELECT doc_id, v.CVE FROM e WHERE v.CVE IS NOT NULL GROUP BY doc_id, v.CVE HAVING count(*) > 1) GROUP BY doc_id),
win AS (SELECT DISTINCT doc_id FROM (SELECT doc_id, unnest(b.Items) AS f FROM (
          SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d)) WHERE f.Name = 'Windows')
SELECT d.doc_id, CAST(coalesce(per.n, 0) AS INTEGER) AS vulnerabilities,
       CAST(coalesce(per.missing, 0) AS INTEGER) AS missing_children, CAST(coalesce(sets.unscored, 0) AS INTEGER) AS unscored_sets,
       CAST(coalesce(per.nulls, 0) AS INTEGER) AS null_cves, CAST(coalesce(rep.repeated, 0) AS INTEGER) AS repeated_cves,
       win.doc_id IS NOT NULL AS has_windows,
       coalesce(per.n, 0) >= 2 AND coalesce(per.missing, 0) = 0 AND coalesce(sets.unscored, 0) = 0 AND win.doc_id IS NOT NULL AS valid
FROM d LEFT JOIN per USING (doc_id) LEFT JOIN sets USING (doc_id) LEFT JOIN rep USING (doc_id) LEFT JOIN win USING (doc_id)
