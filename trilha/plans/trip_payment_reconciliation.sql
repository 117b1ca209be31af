-- Trips whose declared total differs from their accepted payments.
WITH p AS (SELECT id_viagem, CAST(sum(coalesce(valor, 0)) AS DECIMAL(20, 2)) AS paid FROM silver_pagamento GROUP BY ALL)
SELECT v.id_viagem, v.valor_total, p.paid, CAST(p.paid - coalesce(v.valor_total, 0) AS DECIMAL(22, 2)) AS difference
FROM silver_viagem v JOIN p USING (id_viagem)
WHERE p.paid - coalesce(v.valor_total, 0) <> 0
