SELECT doc_id, feed, tracking_id, doc_key, revision, current_release FROM advisory_docs WHERE doc_key IN ('2023-Jul')
