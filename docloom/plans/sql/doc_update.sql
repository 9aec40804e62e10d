WITH a AS (SELECT DISTINCT ON (_id) _id, doc, coalesce(set_fields, []) AS sf FROM doc_actions
           WHERE op = 'update' AND _id IS NOT NULL ORDER BY _id, seq)
SELECT u._id,
       CASE WHEN list_contains(a.sf, 'name') THEN a.doc.name ELSE u.name END AS name,
       CASE WHEN list_contains(a.sf, 'age') THEN a.doc.age ELSE u.age END AS age,
       CASE WHEN list_contains(a.sf, 'sex') THEN a.doc.sex ELSE u.sex END AS sex,
       CASE WHEN list_contains(a.sf, 'bio') THEN a.doc.bio ELSE u.bio END AS bio,
       CASE WHEN list_contains(a.sf, 'tags') THEN a.doc.tags ELSE u.tags END AS tags
FROM user_docs u LEFT JOIN a ON a._id = u._id
