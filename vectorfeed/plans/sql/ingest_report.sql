-- Stored and refused ids per batch and reason.
WITH rows AS (
    SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
), checked AS (
    SELECT id, batch_id,
        CASE
            WHEN text IS NULL THEN 'null_text'
            WHEN strlen(text) > 5000 THEN 'text_too_long'
            WHEN embedding IS NULL OR len(embedding) <> 768 THEN 'bad_dimension'
            WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'bad_vector'
            WHEN list_bool_and(list_transform(embedding, lambda x: x = 0)) THEN 'bad_vector'
        END AS reason
    FROM rows
)
SELECT batch_id, CASE WHEN reason IS NULL THEN 'stored' ELSE 'rejected' END AS status, reason, count(*) AS n
FROM checked
GROUP BY ALL
