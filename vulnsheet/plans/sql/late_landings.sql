SELECT DISTINCT doc_id, feed, current_release, landed_at,
       CAST(epoch_us(landed_at) - epoch_us(current_release) AS DOUBLE) / 86400000000.0 AS delay_days
FROM advisory_docs WHERE (epoch_us(landed_at) - epoch_us(current_release)) / 86400000000.0 > 30
