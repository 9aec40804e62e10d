SELECT _id, 1.0::DOUBLE AS _score FROM user_docs
