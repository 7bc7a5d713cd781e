WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1), defs AS (SELECT feed, doc_id, current_release, family, i.ProductID AS pid, i.Value AS val FROM (
          SELECT feed, doc_id, current_release, f.Name AS family, unnest(f.Items) AS i FROM (
            SELECT lower(trim(feed)) AS feed, doc_id, current_release, unnest(b.Items) AS f FROM (
              SELECT feed, doc_id, current_release, unnest(ProductTree.Branch) AS b FROM d)))
        WHERE i.ProductID IS NOT NULL),
agg AS (SELECT feed, pid, min(current_release) AS first_seen, max(current_release) AS last_seen,
               count(DISTINCT doc_id) AS documents FROM defs GROUP BY feed, pid),
latest AS (SELECT feed, pid, doc_id FROM (SELECT DISTINCT feed, pid, doc_id, current_release FROM defs)
           QUALIFY row_number() OVER (PARTITION BY feed, pid ORDER BY current_release DESC, doc_id DESC) = 1),
nm AS (SELECT x.feed, x.pid, min(x.val) AS name FROM defs x JOIN latest l USING (feed, pid, doc_id)
       WHERE x.val IS NOT NULL GROUP BY x.feed, x.pid),
fm AS (SELECT x.feed, x.pid, min(x.family) AS family FROM defs x JOIN latest l USING (feed, pid, doc_id)
       JOIN nm ON nm.feed = x.feed AND nm.pid = x.pid AND x.val = nm.name GROUP BY x.feed, x.pid)
SELECT agg.feed, agg.pid AS product_id, nm.name, fm.family, agg.first_seen, agg.last_seen, agg.documents
FROM agg LEFT JOIN nm USING (feed, pid) LEFT JOIN fm USING (feed, pid)
