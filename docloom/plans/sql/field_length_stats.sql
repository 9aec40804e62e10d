WITH t AS (SELECT 'name' AS field, coalesce(len(regexp_extract_all(lower(name), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')), 0) AS dl FROM user_docs
           UNION ALL SELECT 'sex', coalesce(len(regexp_extract_all(lower(sex), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')), 0) FROM user_docs
           UNION ALL SELECT 'bio', coalesce(len(regexp_extract_all(lower(bio), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')), 0) FROM user_docs)
SELECT field, count(*) FILTER (WHERE dl > 0) AS docs, sum(dl)::BIGINT AS tokens,
       CASE WHEN count(*) FILTER (WHERE dl > 0) = 0 THEN NULL
            ELSE sum(dl)::DOUBLE / count(*) FILTER (WHERE dl > 0) END AS avgdl,
       max(dl)::BIGINT AS max_dl
FROM t GROUP BY field
