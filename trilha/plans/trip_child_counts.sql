-- Accepted payments, tickets and legs per accepted trip.
SELECT v.id_viagem,
       coalesce(p.payments, 0) AS payments, coalesce(t.tickets, 0) AS tickets, coalesce(l.legs, 0) AS legs,
       p.paid
FROM silver_viagem v
LEFT JOIN (SELECT id_viagem, count(*) AS payments, CAST(sum(valor) AS DECIMAL(20, 2)) AS paid FROM silver_pagamento GROUP BY ALL) p USING (id_viagem)
LEFT JOIN (SELECT id_viagem, count(*) AS tickets FROM silver_passagem GROUP BY ALL) t USING (id_viagem)
LEFT JOIN (SELECT id_viagem, count(*) AS legs FROM silver_trecho GROUP BY ALL) l USING (id_viagem)
