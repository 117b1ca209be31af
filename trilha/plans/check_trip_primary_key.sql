-- Cleaned trip ids on two or more raw rows, plus blank ids.
SELECT nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id_viagem, count(*) AS occurrences
FROM raw_viagem GROUP BY 1
HAVING count(*) > 1 OR nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') IS NULL
