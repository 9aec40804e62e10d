WITH n AS (SELECT regexp_replace(regexp_replace(lower(q), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS q_norm
           FROM search_requests WHERE q IS NOT NULL)
SELECT q_norm, count(*) AS requests FROM n WHERE q_norm <> ''
GROUP BY q_norm HAVING count(*) >= 0.01 * (SELECT count(*) FROM search_requests)
