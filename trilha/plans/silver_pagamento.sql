-- Accepted typed payments from raw_pagamento (identity column omitted), for DuckDB:
-- cleaning, amount parsing, lengths, required values, non-negative amount, and the
-- foreign key to accepted trips (the silver_viagem relation).
WITH cleaned AS (
    SELECT
        nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id_viagem,
        nullif(trim(numero_proposta_pcdp, ' ' || chr(9) || chr(13) || chr(10)), '') AS num_proposta,
        nullif(trim(nome_orgao_pagador, ' ' || chr(9) || chr(13) || chr(10)), '') AS nome_orgao_pagador,
        nullif(trim(nome_unidade_gestora_pagadora, ' ' || chr(9) || chr(13) || chr(10)), '') AS nome_ug_pagadora,
        nullif(trim(tipo_pagamento, ' ' || chr(9) || chr(13) || chr(10)), '') AS tipo_pagamento,
        nullif(trim(valor, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_valor
    FROM raw_pagamento
),
typed AS (SELECT *, CASE WHEN regexp_full_match(t_valor, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?') THEN round(TRY_CAST(replace(replace(t_valor, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_valor FROM cleaned),
bounded AS (SELECT *, CASE WHEN abs(v_valor) <= 99999999.99 THEN CAST(v_valor AS DECIMAL(10, 2)) END AS valor FROM typed)
SELECT id_viagem, num_proposta, nome_orgao_pagador, nome_ug_pagadora, tipo_pagamento, valor
FROM bounded
WHERE id_viagem IS NOT NULL
  AND tipo_pagamento IS NOT NULL
  AND (valor IS NULL OR valor >= 0)
  AND (t_valor IS NULL OR valor IS NOT NULL)
  AND length(id_viagem) <= 20
  AND coalesce(length(num_proposta), 0) <= 20
  AND coalesce(length(nome_orgao_pagador), 0) <= 255
  AND coalesce(length(nome_ug_pagadora), 0) <= 255
  AND length(tipo_pagamento) <= 50
  AND id_viagem IN (SELECT id_viagem FROM silver_viagem)
