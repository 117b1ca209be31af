-- The twenty destination cities reached by the most accepted legs.
WITH c AS (
    SELECT destino_cidade, destino_uf, count(*) AS legs, count(DISTINCT id_viagem) AS trips
    FROM silver_trecho WHERE destino_cidade IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY legs DESC, destino_cidade, destino_uf NULLS LAST) AS INTEGER) AS rank,
           destino_cidade, destino_uf, legs, trips
    FROM c
) WHERE rank <= 20
