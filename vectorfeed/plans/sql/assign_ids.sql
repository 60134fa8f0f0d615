-- One repeatable id per distinct (partition, offset): partition * 2^48 + offset.
SELECT DISTINCT "partition", "offset", (CAST("partition" AS BIGINT) << 48) + "offset" AS id
FROM change_records
