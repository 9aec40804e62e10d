WITH d AS (SELECT DISTINCT seq, _id FROM doc_actions WHERE op = 'delete' AND _id IS NOT NULL),
f AS (SELECT _id, min(seq) AS first_seq FROM d GROUP BY _id)
SELECT d.seq, d._id,
       CASE WHEN d.seq = f.first_seq AND u._id IS NOT NULL THEN 'deleted' ELSE 'not_found' END AS result
FROM d JOIN f ON f._id = d._id LEFT JOIN user_docs u ON u._id = d._id
