-- Running total of accepted trip spending per agency and day of trip start.
WITH daily AS (
    SELECT nome_orgao_superior, data_inicio, count(*) AS trips, CAST(coalesce(sum(valor_total), 0) AS DECIMAL(22, 2)) AS day_value
    FROM silver_viagem WHERE data_inicio IS NOT NULL GROUP BY ALL
)
SELECT nome_orgao_superior, data_inicio, trips, day_value,
       CAST(sum(day_value) OVER (PARTITION BY nome_orgao_superior ORDER BY data_inicio) AS DECIMAL(32, 2)) AS cumulative_value
FROM daily
