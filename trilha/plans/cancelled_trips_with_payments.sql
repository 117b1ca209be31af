-- Trips not carried out that still have accepted payments.
SELECT v.id_viagem, v.nome_orgao_superior, p.payments, p.paid, v.valor_devolucao
FROM silver_viagem v
JOIN (SELECT id_viagem, count(*) AS payments, CAST(sum(valor) AS DECIMAL(20, 2)) AS paid FROM silver_pagamento GROUP BY ALL) p USING (id_viagem)
WHERE lower(v.situacao) = lower('Não realizada')
