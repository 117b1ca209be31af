-- Tickets, fares and fees per means of transport.
SELECT meio_transporte, count(*) AS tickets, CAST(sum(valor_passagem) AS DECIMAL(20, 2)) AS fares,
       CAST(sum(taxa_servico) AS DECIMAL(20, 2)) AS fees
FROM silver_passagem GROUP BY ALL
