SELECT CAST(row_number() OVER (ORDER BY doc_count DESC, key) AS INTEGER) AS rank, key, doc_count
FROM (SELECT sex AS key, count(*) AS doc_count FROM user_docs
      WHERE age BETWEEN 20 AND 40 AND sex IS NOT NULL GROUP BY sex)
ORDER BY doc_count DESC, key
LIMIT 10
