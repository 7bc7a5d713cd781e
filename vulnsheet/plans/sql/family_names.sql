WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, unnest(b.Items) AS f FROM b)
SELECT f.Name AS name, lower(trim(f.Name)) AS loose, count(DISTINCT doc_id) AS documents,
       CAST(sum(coalesce(len(f.Items), 0)) AS BIGINT) AS products, f.Name = 'Windows' AS exact_default,
       lower(trim(f.Name)) = 'windows' AS loose_default
FROM f WHERE f.Name IS NOT NULL GROUP BY f.Name
