-- Payments made by an agency other than the trip's own.
SELECT v.nome_orgao_superior AS trip_agency, p.nome_orgao_pagador AS payer_agency, count(*) AS payments,
       CAST(sum(p.valor) AS DECIMAL(20, 2)) AS total
FROM silver_pagamento p JOIN silver_viagem v USING (id_viagem)
WHERE p.nome_orgao_pagador IS NOT NULL AND p.nome_orgao_pagador <> v.nome_orgao_superior
GROUP BY ALL
