WITH s AS (SELECT _id, age, regexp_extract_all(lower(sex), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') AS tk FROM user_docs),
s_st AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS n,
    sum(len(tk))::DOUBLE / count(*) FILTER (WHERE len(tk) > 0) AS avgdl FROM s),
s_q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('男'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS term),
s_df AS (SELECT q.term, count(*) AS df FROM s_q q JOIN s t ON list_contains(t.tk, q.term) GROUP BY q.term),
s_sc AS (SELECT t._id, sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * len(t.tk) / s.avgdl))) AS score
    FROM (SELECT t._id, t.tk, q.term, len(list_filter(t.tk, lambda e: e = q.term)) AS tf
          FROM s t JOIN s_q q ON list_contains(t.tk, q.term)) t
    JOIN s_df d USING (term) CROSS JOIN s_st s GROUP BY t._id),
n AS (SELECT _id, age, regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') AS tk FROM user_docs),
n_st AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS n,
    sum(len(tk))::DOUBLE / count(*) FILTER (WHERE len(tk) > 0) AS avgdl FROM n),
n_q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('王'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS term),
n_df AS (SELECT q.term, count(*) AS df FROM n_q q JOIN n t ON list_contains(t.tk, q.term) GROUP BY q.term),
n_sc AS (SELECT t._id, sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * len(t.tk) / s.avgdl))) AS score
    FROM (SELECT t._id, t.tk, q.term, len(list_filter(t.tk, lambda e: e = q.term)) AS tf
          FROM n t JOIN n_q q ON list_contains(t.tk, q.term)) t
    JOIN n_df d USING (term) CROSS JOIN n_st s GROUP BY t._id)
SELECT u._id, coalesce(s.score, 0.0) + coalesce(n.score, 0.0) AS _score
FROM user_docs u LEFT JOIN s_sc s USING (_id) LEFT JOIN n_sc n USING (_id)
WHERE s.score IS NOT NULL OR n.score IS NOT NULL
