SELECT k._id, u._id IS NOT NULL AS found, u.name, u.age, u.sex, u.bio, u.tags
FROM (SELECT DISTINCT _id FROM doc_actions WHERE _id IS NOT NULL) k LEFT JOIN user_docs u USING (_id)
