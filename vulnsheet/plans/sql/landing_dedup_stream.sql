SELECT doc_id, any_value(feed) AS feed, any_value(tracking_id) AS tracking_id, any_value(doc_key) AS doc_key,
       any_value(revision) AS revision, min(landed_at) AS landed_at
FROM advisory_docs GROUP BY doc_id
