WITH g AS (SELECT tracking_id, count(DISTINCT doc_id) AS versions, min(landed_at) AS first_landed, max(landed_at) AS last_landed
           FROM advisory_docs GROUP BY tracking_id),
c AS (SELECT tracking_id, doc_id, feed, doc_key, revision, current_release FROM advisory_docs
      QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY current_release DESC, doc_id DESC) = 1)
SELECT c.tracking_id, c.doc_id, c.feed, c.doc_key, c.revision, c.current_release, g.versions, g.first_landed, g.last_landed
FROM c JOIN g USING (tracking_id)
