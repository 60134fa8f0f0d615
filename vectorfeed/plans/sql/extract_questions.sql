-- The first non-blank, form-decoded value of 'question' on path '/query', per distinct query_id.
WITH log AS (
    SELECT DISTINCT query_id, url FROM query_log
), split AS (
    SELECT query_id,
        CASE WHEN position('?' IN url) > 0 AND split_part(url, '?', 1) = '/query'
             THEN split_part(substr(url, position('?' IN url) + 1), '#', 1) END AS qs
    FROM log
), items AS (
    SELECT query_id, generate_subscripts(string_split(qs, '&'), 1) AS i, unnest(string_split(qs, '&')) AS item
    FROM split WHERE qs IS NOT NULL
), vals AS (
    SELECT query_id, i,
        CASE WHEN position('=' IN item) > 0 THEN substr(item, position('=' IN item) + 1) ELSE '' END AS raw
    FROM items WHERE split_part(item, '=', 1) = 'question'
), decoded AS (
    SELECT query_id, i,
        CASE WHEN regexp_full_match(raw, '([^%]|%[0-9A-Fa-f]{2})*')
             THEN try(url_decode(replace(raw, '+', '%20'))) END AS v
    FROM vals
), candidates AS (
    SELECT query_id, i, v FROM decoded
    WHERE v IS NULL OR NOT regexp_full_match(v, '[\t\n\x0b\x0c\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
), firsts AS (
    SELECT query_id, (list(v ORDER BY i))[1] AS question FROM candidates GROUP BY query_id
), questions AS (
    SELECT l.query_id, f.question FROM (SELECT DISTINCT query_id FROM query_log) l LEFT JOIN firsts f USING (query_id)
)
SELECT query_id, question FROM questions
