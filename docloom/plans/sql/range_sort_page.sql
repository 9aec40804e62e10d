WITH hits AS (SELECT _id, age FROM user_docs WHERE age BETWEEN 20 AND 40)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY age DESC, _id) AS INTEGER) AS rank, _id, age, (SELECT count(*) FROM hits) AS total
  FROM hits) WHERE rank BETWEEN 11 AND 20
