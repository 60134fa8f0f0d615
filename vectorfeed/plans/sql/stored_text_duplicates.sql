-- Texts stored under more than one accepted id, keyed by their SHA-256.
WITH stored AS (
    SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
    WHERE text IS NOT NULL AND strlen(text) <= 5000
      AND embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
)
SELECT sha256(text) AS text_sha256, count(*) AS n_ids, min(id) AS first_id, max(id) AS last_id,
    min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM stored
GROUP BY sha256(text)
HAVING count(*) > 1
