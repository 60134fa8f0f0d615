-- Accepted rows per collection, all and those after its newest successful index and training runs.
WITH rows AS (
    SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
), stored AS (
    SELECT b.collection, r.batch_id
    FROM rows r JOIN collection_batches b USING (batch_id)
    WHERE text IS NOT NULL AND strlen(text) <= 5000 AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
), done AS (
    SELECT collection, max(last_batch_id) AS indexed, max(last_batch_id) FILTER (kind = 'train') AS trained
    FROM index_runs WHERE status = 'ok' GROUP BY collection
)
SELECT c.collection, any_value(indexed) AS last_indexed_batch, any_value(trained) AS last_trained_batch,
    count(s.batch_id) AS stored_rows,
    count(s.batch_id) FILTER (indexed IS NULL OR s.batch_id > indexed) AS new_rows,
    count(DISTINCT s.batch_id) FILTER (indexed IS NULL OR s.batch_id > indexed) AS new_batches,
    count(s.batch_id) FILTER (trained IS NULL OR s.batch_id > trained) AS rows_since_training
FROM (SELECT DISTINCT collection FROM collection_batches) c
LEFT JOIN done USING (collection)
LEFT JOIN stored s ON s.collection = c.collection
GROUP BY c.collection
