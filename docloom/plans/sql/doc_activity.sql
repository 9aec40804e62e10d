WITH a AS (SELECT DISTINCT ON (seq) seq, _id, op, ts FROM doc_actions WHERE _id IS NOT NULL ORDER BY seq)
SELECT _id, count(*) AS actions,
       count(*) FILTER (WHERE op = 'index') AS index_count,
       count(*) FILTER (WHERE op = 'update') AS update_count,
       count(*) FILTER (WHERE op = 'delete') AS delete_count,
       count(*) FILTER (WHERE op NOT IN ('index', 'update', 'delete')) AS other_count,
       min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS first_ts, max(ts) AS last_ts
FROM a GROUP BY _id
