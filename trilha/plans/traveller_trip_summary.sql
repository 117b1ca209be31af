-- Trips, spend and active period per named traveller.
SELECT nome_viajante, count(*) AS trips, CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value,
       min(data_inicio) AS first_start, max(data_inicio) AS last_start, count(DISTINCT nome_orgao_superior) AS agencies
FROM silver_viagem
WHERE nome_viajante IS NOT NULL AND lower(nome_viajante) <> lower('Informações protegidas por sigilo')
GROUP BY ALL
