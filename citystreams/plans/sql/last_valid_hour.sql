-- Last entry flagged exactly "V", by list position, of each decoded air record.
WITH nothing AS (SELECT 1)
-- include: air_readings
SELECT kafka_partition, kafka_offset, json_extract_string(last_hour, '$.hora') AS hora,
       json_extract_string(last_hour, '$.valor') AS valor
FROM air_valid
