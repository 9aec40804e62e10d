SELECT _id, age, 1.0::DOUBLE AS _score FROM user_docs WHERE age IN (24, 22, 18)
