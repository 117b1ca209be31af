-- Trips under way and distinct travellers away, per calendar day.
WITH days AS (
    SELECT CAST(unnest(generate_series(CAST(data_inicio AS TIMESTAMP), CAST(data_fim AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day,
           nome_viajante
    FROM silver_viagem
    WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL AND data_fim >= data_inicio
)
SELECT day, count(*) AS trips, count(DISTINCT nome_viajante) AS travellers FROM days GROUP BY day
