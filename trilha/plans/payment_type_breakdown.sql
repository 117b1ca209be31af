-- Payments and amounts per paying agency and payment type.
SELECT nome_orgao_pagador, tipo_pagamento, count(*) AS payments, CAST(sum(valor) AS DECIMAL(20, 2)) AS total
FROM silver_pagamento GROUP BY ALL
