-- Accepted typed legs (identity omitted), for DuckDB: row rules, (trip, leg number)
-- uniqueness over all typed legs, and the foreign key to accepted trips.
WITH repeated AS (
    SELECT id_viagem, sequencia_trecho
    FROM silver_trecho_rows
    WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL
    GROUP BY id_viagem, sequencia_trecho
    HAVING count(*) > 1
)
SELECT l.id_viagem, l.sequencia_trecho, l.origem_data, l.origem_uf, l.origem_cidade, l.destino_data,
       l.destino_uf, l.destino_cidade, l.meio_transporte, l.numero_diarias
FROM silver_trecho_rows l
LEFT JOIN repeated r ON l.id_viagem = r.id_viagem AND l.sequencia_trecho = r.sequencia_trecho
WHERE l.row_ok AND r.id_viagem IS NULL
  AND l.id_viagem IN (SELECT id_viagem FROM silver_viagem)
