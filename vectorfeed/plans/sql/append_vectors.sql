-- The collection after appending the accepted rows: one row per accepted id.
SELECT DISTINCT ON (id) id, batch_id, text, embedding FROM embedded_texts
    WHERE text IS NOT NULL AND strlen(text) <= 5000
      AND embedding IS NOT NULL AND len(embedding) = 768
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))
      AND NOT list_bool_and(list_transform(embedding, lambda x: x = 0))
