SELECT (SELECT count(DISTINCT name) FROM user_docs) AS distinct_names,
       (SELECT count(DISTINCT _id) FROM doc_actions) AS distinct_targets
