WITH t AS (SELECT 'name' AS field, _id, regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') AS tk FROM user_docs
           UNION ALL SELECT 'bio', _id, regexp_extract_all(lower(bio), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') FROM user_docs),
x AS (SELECT field, _id, unnest(tk) AS term FROM t WHERE len(tk) > 0),
p AS (SELECT field, term, _id, count(*) AS tf FROM x GROUP BY field, term, _id)
SELECT field, term, count(*) AS df, sum(tf)::BIGINT AS cf FROM p GROUP BY field, term
