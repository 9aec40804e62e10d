WITH r AS (SELECT field, regexp_replace(regexp_replace(lower(q), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS completion FROM search_requests),
s AS (SELECT field, completion, count(*) AS requests FROM r WHERE completion <> '' GROUP BY ALL),
w AS (SELECT *, unnest(regexp_extract_all(completion, '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS term FROM s),
d AS (SELECT 'name' AS field, name AS text FROM user_docs UNION ALL SELECT 'sex', sex FROM user_docs UNION ALL SELECT 'bio', bio FROM user_docs),
k AS (SELECT DISTINCT field, unnest(regexp_extract_all(lower(text), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS term FROM d),
u AS (SELECT DISTINCT field, completion, requests FROM w JOIN k USING (field, term)),
p AS (SELECT *, unnest(list_transform(range(1, length(completion) + 1), lambda n: left(completion, n))) AS prefix FROM u)
SELECT field, prefix, CAST(row_number() OVER (PARTITION BY field, prefix ORDER BY requests DESC, completion) AS INTEGER) AS rank, completion, requests
FROM p QUALIFY rank <= 10
