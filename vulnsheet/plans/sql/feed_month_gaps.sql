WITH months AS (SELECT DISTINCT lower(trim(feed)) AS feed, strptime((split_part(trim(doc_key), '-', 1) || '-' || upper(substr(split_part(trim(doc_key), '-', 2), 1, 1)) || lower(substr(split_part(trim(doc_key), '-', 2), 2))), '%Y-%b') AS m FROM advisory_docs),
last AS (SELECT max(m) AS last FROM months),
act AS (SELECT lower(trim(feed)) AS feed, strptime(split_part(trim(first_month), '-', 1) || '-' || upper(substr(split_part(trim(first_month), '-', 2), 1, 1)) || lower(substr(split_part(trim(first_month), '-', 2), 2)), '%Y-%b') AS first FROM feeds WHERE active),
every AS (SELECT feed, unnest(generate_series(first, (SELECT last FROM last), INTERVAL 1 MONTH)) AS m FROM act)
SELECT e.feed, strftime(e.m, '%Y-%b') AS month FROM every e
WHERE NOT EXISTS (SELECT 1 FROM months x WHERE x.feed = e.feed AND x.m = e.m)
