WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1), defs AS (SELECT feed, doc_id, current_release, family, i.ProductID AS pid, i.Value AS val FROM (
          SELECT feed, doc_id, current_release, f.Name AS family, unnest(f.Items) AS i FROM (
            SELECT lower(trim(feed)) AS feed, doc_id, current_release, unnest(b.Items) AS f FROM (
              SELECT feed, doc_id, current_release, unnest(ProductTree.Branch) AS b FROM d)))
        WHERE i.ProductID IS NOT NULL),
per AS (SELECT feed, pid, doc_id, current_release, min(val) AS name FROM defs GROUP BY feed, pid, doc_id, current_release),
mk AS (SELECT *, CASE WHEN lag(doc_id) OVER w IS NULL OR (lag(name) OVER w IS DISTINCT FROM name) THEN 1 ELSE 0 END AS chg
       FROM per WINDOW w AS (PARTITION BY feed, pid ORDER BY current_release, doc_id)),
st AS (SELECT *, sum(chg) OVER (PARTITION BY feed, pid ORDER BY current_release, doc_id ROWS UNBOUNDED PRECEDING) AS stretch FROM mk),
g AS (SELECT feed, pid, stretch, arg_min(name, (current_release, doc_id)) AS name, min(current_release) AS valid_from,
             count(*) AS documents FROM st GROUP BY feed, pid, stretch)
SELECT feed, pid AS product_id, name, valid_from, lead(valid_from) OVER (PARTITION BY feed, pid ORDER BY stretch) AS valid_to, documents
FROM g
