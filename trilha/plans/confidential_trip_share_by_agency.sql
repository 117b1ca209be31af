-- Accepted trips with a withheld traveller identity, per agency.
SELECT nome_orgao_superior, count(*) AS trips,
       count(*) FILTER (WHERE lower(nome_viajante) = lower('Informações protegidas por sigilo')) AS confidential,
       CAST(sum(valor_total) FILTER (WHERE lower(nome_viajante) = lower('Informações protegidas por sigilo')) AS DECIMAL(22, 2)) AS confidential_value
FROM silver_viagem GROUP BY ALL
