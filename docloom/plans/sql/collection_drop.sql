SELECT true AS existed_before, (SELECT count(*) FROM user_docs) AS rows_before, false AS exists_after
