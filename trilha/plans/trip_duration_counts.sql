-- Accepted trips by length in days.
SELECT duracao_dias, count(*) AS trips, CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value
FROM silver_viagem GROUP BY ALL
