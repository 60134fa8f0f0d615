-- Each question's hit texts in rank order, duplicates kept.
WITH stored AS (
    SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
    WHERE text IS NOT NULL AND strlen(text) <= 5000
      AND embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
), questions AS (
    SELECT query_id, embedding FROM question_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
), scored AS (
    SELECT q.query_id, s.id,
        round(list_cosine_similarity(CAST(q.embedding AS DOUBLE[]), CAST(s.embedding AS DOUBLE[])), 6) AS score
    FROM questions q CROSS JOIN stored s
), hits AS (
    SELECT query_id, id, score,
        CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id) AS INTEGER) AS rank
    FROM scored
    QUALIFY rank <= 400
)
SELECT h.query_id, list(s.text ORDER BY h.rank) AS texts, CAST(count(*) AS INTEGER) AS n_hits
FROM hits h JOIN stored s USING (id)
GROUP BY h.query_id
