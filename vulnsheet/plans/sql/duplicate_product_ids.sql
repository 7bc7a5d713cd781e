WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, unnest(b.Items) AS f FROM b),
i AS (SELECT doc_id, unnest(f.Items) AS i FROM f)
SELECT doc_id, i.ProductID AS product_id, count(*) AS occurrences,
       coalesce(list_sort(list(DISTINCT i.Value) FILTER (WHERE i.Value IS NOT NULL)), []) AS names
FROM i WHERE i.ProductID IS NOT NULL GROUP BY doc_id, i.ProductID HAVING count(*) >= 2
