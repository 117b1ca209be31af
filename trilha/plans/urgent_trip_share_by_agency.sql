-- Accepted trips flagged urgent per agency.
SELECT nome_orgao_superior, count(*) AS trips, count(*) FILTER (WHERE lower(viagem_urgente) = 'sim') AS urgent,
       CAST(count(*) FILTER (WHERE lower(viagem_urgente) = 'sim') AS DOUBLE) / count(*) AS urgent_share
FROM silver_viagem GROUP BY ALL
