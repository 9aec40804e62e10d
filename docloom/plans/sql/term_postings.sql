WITH t AS (SELECT _id, regexp_extract_all(lower(bio), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+') AS tk FROM user_docs),
x AS (SELECT _id, len(tk) AS dl, unnest(tk) AS term FROM t WHERE len(tk) > 0)
SELECT _id, term, count(*) AS tf, any_value(dl)::BIGINT AS dl FROM x GROUP BY _id, term
