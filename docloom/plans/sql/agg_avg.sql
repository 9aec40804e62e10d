SELECT avg(age)::DOUBLE AS avg_age FROM user_docs
