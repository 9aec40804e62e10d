WITH a AS (SELECT DISTINCT ON (_id) _id, doc FROM doc_actions
           WHERE op = 'index' AND _id IS NOT NULL ORDER BY _id, seq)
SELECT _id, name, age, sex, bio, tags FROM user_docs WHERE _id NOT IN (SELECT _id FROM a)
UNION ALL
SELECT _id, doc.name, doc.age, doc.sex, doc.bio, doc.tags FROM a
