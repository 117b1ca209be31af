-- Per child table: rows, rows naming no accepted trip, rows with a blank trip id.
WITH ids AS (
    SELECT 'raw_pagamento' AS child_table, nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id FROM raw_pagamento
    UNION ALL
    SELECT 'raw_passagem', nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') FROM raw_passagem
    UNION ALL
    SELECT 'raw_trecho', nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') FROM raw_trecho
)
SELECT child_table, count(*) AS rows,
       count(*) FILTER (WHERE id IS NOT NULL AND id NOT IN (SELECT id_viagem FROM silver_viagem)) AS orphans,
       count(*) FILTER (WHERE id IS NULL) AS blank_ids
FROM ids GROUP BY child_table
