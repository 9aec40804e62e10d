WITH d AS (SELECT _id, list_distinct(regexp_extract_all(lower(bio), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd}|\p{M})+')) AS terms,
                  list_distinct(list_transform(tags, lambda t: lower(trim(t, ' ')))) AS tags FROM user_docs),
h AS (SELECT * FROM d WHERE len(terms) > 0),
n AS (SELECT count(*) AS docs FROM h),
t AS (SELECT tag, terms FROM (SELECT unnest(tags) AS tag, terms FROM h) WHERE tag <> ''),
td AS (SELECT tag, count(*) AS tag_docs FROM t GROUP BY tag),
bg AS (SELECT term, count(*) AS bg_count FROM (SELECT unnest(terms) AS term FROM h) GROUP BY term),
c AS (SELECT tag, term, count(*) AS doc_count FROM (SELECT tag, unnest(terms) AS term FROM t) GROUP BY tag, term),
s AS (SELECT *, round((doc_count / tag_docs - bg_count / docs) * (doc_count / tag_docs) / (bg_count / docs), 9) AS score
      FROM c JOIN td USING (tag) JOIN bg USING (term), n WHERE doc_count >= 3 AND doc_count * docs > bg_count * tag_docs)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY score DESC, term) AS INTEGER) AS rank, term, score, doc_count, tag_docs, bg_count
FROM s QUALIFY rank <= 10
