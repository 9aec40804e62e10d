SELECT field, type, position, populated, total FROM (
  SELECT '_id' AS field, 'STRING' AS type, 1 AS position, count(_id) AS populated, count(*) AS total FROM user_docs
  UNION ALL SELECT 'name', 'STRING', 2, count(name), count(*) FROM user_docs
  UNION ALL SELECT 'age', 'BIGINT', 3, count(age), count(*) FROM user_docs
  UNION ALL SELECT 'sex', 'STRING', 4, count(sex), count(*) FROM user_docs
  UNION ALL SELECT 'bio', 'STRING', 5, count(bio), count(*) FROM user_docs
  UNION ALL SELECT 'tags', 'ARRAY<STRING>', 6, count(tags), count(*) FROM user_docs)
