-- One streaming chat request per asked question: instruction + context, then the question.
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
), stored AS (
    SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
    WHERE text IS NOT NULL AND strlen(text) <= 5000
      AND embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
), usable AS (
    SELECT query_id, embedding FROM question_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
), scored AS (
    SELECT q.query_id, s.id, s.text,
        round(list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(s.embedding AS DOUBLE[])), 6) AS score
    FROM usable q CROSS JOIN stored s
), hits AS (
    SELECT query_id, id, text, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS rank
    FROM scored
    QUALIFY rank <= 400
), texts AS (
    SELECT query_id, list(text ORDER BY rank) AS texts FROM hits GROUP BY query_id
), contexts AS (
    SELECT a.query_id, a.question,
        coalesce(t.texts, CAST([] AS VARCHAR[])) AS texts,
        CASE
            WHEN v.query_id IS NULL OR v.embedding IS NULL THEN 'no_vector'
            WHEN len(v.embedding) <> 768
              OR list_bool_or(list_transform(v.embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
              OR list_bool_and(list_transform(v.embedding, lambda x: x = 0)) THEN 'bad_vector'
            WHEN t.texts IS NULL THEN 'no_hits'
        END AS error
    FROM questions a
    LEFT JOIN question_vectors v USING (query_id)
    LEFT JOIN texts t USING (query_id)
    WHERE a.question IS NOT NULL
)
SELECT query_id,
    'LM Studio Community/Meta-Llama-3-8B-Instruct-GGUF' AS model,
    [{'role': 'system', 'content': 'Given the following context, perform query and reply with results: ' || CAST(to_json(texts) AS VARCHAR)},
     {'role': 'user', 'content': question}] AS messages,
    CAST(0.5 AS DOUBLE) AS temperature,
    CAST(-1 AS INTEGER) AS max_tokens,
    true AS stream
FROM contexts
