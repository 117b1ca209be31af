-- One row per destination in each accepted trip's destination list.
WITH pieces AS (
    SELECT id_viagem, valor_total, i, trim(string_split(destinos, ',')[i], ' ' || chr(9) || chr(13) || chr(10)) AS piece
    FROM silver_viagem, generate_series(1, len(string_split(destinos, ','))) AS g(i)
    WHERE destinos IS NOT NULL
),
kept AS (
    SELECT id_viagem, valor_total, piece, CAST(row_number() OVER (PARTITION BY id_viagem ORDER BY i) AS INTEGER) AS position
    FROM pieces WHERE piece <> ''
),
split AS (
    SELECT id_viagem, valor_total, position, piece,
           CASE WHEN strpos(piece, '/') > 0 THEN length(piece) - strpos(reverse(piece), '/') + 1 END AS slash
    FROM kept
)
SELECT id_viagem, position,
       nullif(CASE WHEN slash IS NULL THEN piece ELSE trim(substr(piece, 1, slash - 1), ' ' || chr(9) || chr(13) || chr(10)) END, '') AS city,
       nullif(CASE WHEN slash IS NULL THEN NULL ELSE trim(substr(piece, slash + 1), ' ' || chr(9) || chr(13) || chr(10)) END, '') AS uf
FROM split
