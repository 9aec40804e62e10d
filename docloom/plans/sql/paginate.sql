SELECT CAST(CASE WHEN rank <= 5 THEN 1 ELSE 2 END AS INTEGER) AS page, rank, _id, age FROM (
  SELECT CAST(row_number() OVER (ORDER BY age, _id) AS INTEGER) AS rank, _id, age
  FROM user_docs WHERE age IN (24, 22, 18)) WHERE rank <= 10
