SELECT _id, name, age, sex, bio, tags FROM user_docs
