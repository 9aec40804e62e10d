SELECT row_number() OVER (ORDER BY age ASC NULLS LAST, _id) AS rank, _id, age FROM user_docs
