SELECT _id, age, 1.0::DOUBLE AS _score FROM user_docs WHERE age BETWEEN CAST('20' AS BIGINT) AND CAST('40' AS BIGINT)
