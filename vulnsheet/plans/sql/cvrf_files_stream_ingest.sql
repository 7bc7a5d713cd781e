WITH f AS (
  SELECT file_id, path,
         regexp_replace(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                        '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
  FROM cvrf_files),
v AS (
  SELECT *, CASE WHEN t IS NULL OR t = '' THEN false
                 ELSE coalesce(json_type(TRY_CAST(t AS JSON)) = 'OBJECT', false) END AS valid,
         TRY_CAST(t AS JSON) AS j
  FROM f)
SELECT file_id,
       CASE WHEN regexp_matches(path, 'landing/[^/]+') THEN regexp_extract(path, 'landing/([^/]+)', 1) END AS feed,
       CASE WHEN regexp_matches(path, 'doc_key=[^/]+') THEN regexp_extract(path, 'doc_key=([^/]+)', 1) END AS doc_key,
       valid,
       CASE WHEN valid THEN NULL WHEN t IS NULL OR t = '' THEN 'empty' ELSE 'malformed' END AS reason,
       CASE WHEN valid THEN json_extract_string(j, '$.DocumentTracking.Identification.ID.Value') END AS tracking_id,
       CASE WHEN valid AND json_type(j, '$.Vulnerability') = 'ARRAY'
            THEN CAST(json_array_length(j, '$.Vulnerability') AS INTEGER) END AS vulnerabilities
FROM v
