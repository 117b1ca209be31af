-- Declared spend of accepted trips against their accepted payments, per agency.
WITH paid AS (SELECT id_viagem, sum(valor) AS paid FROM silver_pagamento GROUP BY ALL)
SELECT v.nome_orgao_superior, count(*) AS trips, CAST(sum(v.valor_total) AS DECIMAL(22, 2)) AS declared,
       CAST(sum(p.paid) AS DECIMAL(22, 2)) AS paid,
       CASE WHEN sum(v.valor_total) <> 0 THEN CAST(sum(p.paid) AS DOUBLE) / CAST(sum(v.valor_total) AS DOUBLE) END AS coverage
FROM silver_viagem v LEFT JOIN paid p USING (id_viagem)
GROUP BY ALL
