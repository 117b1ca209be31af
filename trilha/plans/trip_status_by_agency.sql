-- Accepted trips and spend per agency and reported status.
SELECT nome_orgao_superior, situacao, count(*) AS trips, CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value
FROM silver_viagem GROUP BY ALL
