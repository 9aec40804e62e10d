WITH c AS (SELECT regexp_replace(regexp_replace(lower(q), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS q_norm, count(*) AS requests FROM search_requests
           WHERE q IS NOT NULL AND regexp_replace(regexp_replace(lower(q), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, q_norm) AS INTEGER) AS rank, q_norm, requests
FROM c ORDER BY requests DESC, q_norm LIMIT 20
