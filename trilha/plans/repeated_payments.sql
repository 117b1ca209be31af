-- Accepted payments repeated with the same trip, paying unit, type and amount.
SELECT id_viagem, nome_ug_pagadora, tipo_pagamento, valor, count(*) AS occurrences
FROM silver_pagamento GROUP BY ALL HAVING count(*) > 1
