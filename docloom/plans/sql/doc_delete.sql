SELECT * FROM user_docs
WHERE _id NOT IN (SELECT _id FROM doc_actions WHERE op = 'delete' AND _id IS NOT NULL)
