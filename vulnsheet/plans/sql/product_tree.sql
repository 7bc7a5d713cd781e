WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
b AS (SELECT doc_id, doc_key, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, doc_key, unnest(b.Items) AS f FROM b),
w AS (SELECT * FROM f WHERE f.Name = 'Windows'),
i AS (SELECT w.doc_id, w.doc_key, x.i FROM w LEFT JOIN LATERAL (SELECT unnest(w.f.Items) AS i) x ON true)
SELECT doc_id, doc_key, i.ProductID AS ProductTree_ProductID, i.Value AS ProductTree_Value FROM i
