WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, b.Name AS branch, unnest(b.Items) AS f FROM b),
i AS (SELECT doc_id, branch, f.Name AS family, unnest(f.Items) AS i FROM f)
SELECT doc_id, branch, family, i.ProductID AS product_id, i.Value AS product_name FROM i
