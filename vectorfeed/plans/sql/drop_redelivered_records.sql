-- Records without copies (same topic, partition, offset) and without redeliveries of earlier bytes.
WITH records AS (
    SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_records
), firsts AS (
    SELECT topic, "partition", key, value, min("offset") AS first_offset
    FROM records WHERE key IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp", r.timestampType
FROM records r
LEFT JOIN firsts f ON f.topic = r.topic AND f."partition" = r."partition" AND f.key = r.key AND f.value = r.value
WHERE r.key IS NULL OR r.value IS NULL OR r."offset" = f.first_offset
