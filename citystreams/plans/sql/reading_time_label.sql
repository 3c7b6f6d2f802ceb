-- Date and last valid hour as plain text; a null part reads "null".
WITH nothing AS (SELECT 1)
-- include: air_readings
SELECT kafka_partition, kafka_offset, coalesce(fecha, 'null') || ' ' || coalesce(hora, 'null') || ':00' AS fechaHora
FROM air_hour
