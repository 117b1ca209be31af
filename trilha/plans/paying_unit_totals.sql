-- Payments, amounts, trips and payment types per paying unit.
SELECT nome_ug_pagadora, count(*) AS payments, count(DISTINCT id_viagem) AS trips,
       CAST(sum(valor) AS DECIMAL(20, 2)) AS total,
       list_sort(coalesce(list(DISTINCT tipo_pagamento) FILTER (WHERE tipo_pagamento IS NOT NULL), [])) AS types
FROM silver_pagamento GROUP BY ALL
