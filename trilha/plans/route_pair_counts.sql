-- Accepted legs per origin, destination and means of transport.
SELECT origem_uf, origem_cidade, destino_uf, destino_cidade, meio_transporte, count(*) AS legs,
       count(DISTINCT id_viagem) AS trips, CAST(sum(numero_diarias) AS DECIMAL(20, 2)) AS per_diem
FROM silver_trecho GROUP BY ALL
