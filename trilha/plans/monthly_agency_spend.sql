-- Accepted trips and spend per agency and month of trip start.
SELECT nome_orgao_superior, CAST(date_trunc('month', data_inicio) AS DATE) AS month, count(*) AS trips,
       CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value
FROM silver_viagem GROUP BY ALL
