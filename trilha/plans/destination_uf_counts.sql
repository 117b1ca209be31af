-- Accepted trips and spend per destination state, each trip once per state.
WITH pieces AS (
    SELECT id_viagem, valor_total, trim(string_split(destinos, ',')[i], ' ' || chr(9) || chr(13) || chr(10)) AS piece
    FROM silver_viagem, generate_series(1, len(string_split(destinos, ','))) AS g(i)
    WHERE destinos IS NOT NULL
),
ufs AS (
    SELECT DISTINCT id_viagem, valor_total,
           CASE WHEN strpos(piece, '/') > 0
                THEN nullif(trim(substr(piece, length(piece) - strpos(reverse(piece), '/') + 2), ' ' || chr(9) || chr(13) || chr(10)), '')
           END AS uf
    FROM pieces WHERE piece <> ''
)
SELECT uf, count(*) AS trips, CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value FROM ufs GROUP BY uf
