WITH m AS (SELECT _id, age, regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') AS tk FROM user_docs),
m_st AS (SELECT count(*) FILTER (WHERE len(tk) > 0) AS n,
    sum(len(tk))::DOUBLE / count(*) FILTER (WHERE len(tk) > 0) AS avgdl FROM m),
m_q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('李'), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS term),
m_df AS (SELECT q.term, count(*) AS df FROM m_q q JOIN m t ON list_contains(t.tk, q.term) GROUP BY q.term),
m_sc AS (SELECT t._id, sum(ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * tf * 2.2
        / (tf + 1.2 * (0.25 + 0.75 * len(t.tk) / s.avgdl))) AS score
    FROM (SELECT t._id, t.tk, q.term, len(list_filter(t.tk, lambda e: e = q.term)) AS tf
          FROM m t JOIN m_q q ON list_contains(t.tk, q.term)) t
    JOIN m_df d USING (term) CROSS JOIN m_st s GROUP BY t._id)
SELECT u._id, 1.0 + m.score AS _score FROM user_docs u JOIN m_sc m USING (_id) WHERE u.age = 22
