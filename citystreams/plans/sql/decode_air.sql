-- Decoded air messages with their ordered hour lists.
WITH nothing AS (SELECT 1)
-- include: air_readings
SELECT estacion, magnitud, tecnica, horario, fecha,
       list_transform(hours, lambda h: struct_pack(hora := json_extract_string(h, '$.hora'),
                                                   valor := json_extract_string(h, '$.valor'),
                                                   isValid := json_extract_string(h, '$.isValid'))) AS listaHoras,
       arrival_ts
FROM air_dec
