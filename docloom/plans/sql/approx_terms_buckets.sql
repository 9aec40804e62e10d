SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count
FROM (SELECT name AS key, count(*) AS doc_count FROM user_docs WHERE name IS NOT NULL GROUP BY name)
ORDER BY doc_count DESC, key
LIMIT 10
