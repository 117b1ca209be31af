-- Accepted trips, total value and total days per agency, over the silver_viagem relation.
SELECT
    nome_orgao_superior,
    count(*) AS trips,
    CAST(sum(valor_total) AS DECIMAL(22, 2)) AS total_value,
    CAST(sum(duracao_dias) AS BIGINT) AS total_days
FROM silver_viagem
GROUP BY nome_orgao_superior
