-- Per-diem spend per travel day, per agency.
SELECT nome_orgao_superior, count(*) AS trips, CAST(sum(duracao_dias) AS BIGINT) AS days,
       CAST(sum(valor_diarias) AS DECIMAL(22, 2)) AS per_diem,
       CAST(sum(valor_diarias) AS DOUBLE) / CAST(sum(duracao_dias) AS DOUBLE) AS rate
FROM silver_viagem WHERE valor_diarias IS NOT NULL AND duracao_dias > 0 GROUP BY ALL
