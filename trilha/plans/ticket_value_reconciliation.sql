-- Trips whose declared ticket spend differs from their tickets' fares plus fees.
WITH t AS (
    SELECT id_viagem, count(*) AS tickets,
           CAST(sum(coalesce(valor_passagem, 0) + coalesce(taxa_servico, 0)) AS DECIMAL(21, 2)) AS ticketed
    FROM silver_passagem GROUP BY ALL
)
SELECT v.id_viagem, CAST(coalesce(v.valor_passagens, 0) AS DECIMAL(10, 2)) AS declared, t.tickets, t.ticketed,
       CAST(t.ticketed - coalesce(v.valor_passagens, 0) AS DECIMAL(22, 2)) AS difference
FROM silver_viagem v JOIN t USING (id_viagem)
WHERE t.ticketed - coalesce(v.valor_passagens, 0) <> 0
