SELECT max(age)::DOUBLE AS max_age FROM user_docs
