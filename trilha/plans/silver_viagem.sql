-- Accepted typed trips from raw_viagem, written for DuckDB as an independent statement
-- of the trip rules: clean (strip space, tab, CR, LF; blank is NULL), parse, check lengths,
-- required values, non-negative per diem and the primary key, derive total and duration.
WITH cleaned AS (
    SELECT
        nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id_viagem,
        nullif(trim(numero_proposta_pcdp, ' ' || chr(9) || chr(13) || chr(10)), '') AS num_proposta,
        nullif(trim(situacao, ' ' || chr(9) || chr(13) || chr(10)), '') AS situacao,
        nullif(trim(viagem_urgente, ' ' || chr(9) || chr(13) || chr(10)), '') AS viagem_urgente,
        nullif(trim(codigo_orgao_superior, ' ' || chr(9) || chr(13) || chr(10)), '') AS cod_orgao_superior,
        nullif(trim(nome_orgao_superior, ' ' || chr(9) || chr(13) || chr(10)), '') AS nome_orgao_superior,
        nullif(trim(nome, ' ' || chr(9) || chr(13) || chr(10)), '') AS nome_viajante,
        nullif(trim(cargo, ' ' || chr(9) || chr(13) || chr(10)), '') AS cargo,
        nullif(trim(periodo_data_inicio, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_inicio,
        nullif(trim(periodo_data_fim, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_fim,
        nullif(trim(destinos, ' ' || chr(9) || chr(13) || chr(10)), '') AS destinos,
        nullif(trim(motivo, ' ' || chr(9) || chr(13) || chr(10)), '') AS motivo,
        nullif(trim(valor_diarias, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_diarias,
        nullif(trim(valor_passagens, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_passagens,
        nullif(trim(valor_devolucao, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_devolucao,
        nullif(trim(valor_outros_gastos, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_outros
    FROM raw_viagem
),
typed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(t_inicio, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN CAST(try_strptime(t_inicio, '%d/%m/%Y') AS DATE) END AS data_inicio,
        CASE WHEN regexp_full_match(t_fim, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN CAST(try_strptime(t_fim, '%d/%m/%Y') AS DATE) END AS data_fim,
        CASE WHEN regexp_full_match(t_diarias, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
             THEN round(TRY_CAST(replace(replace(t_diarias, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_diarias,
        CASE WHEN regexp_full_match(t_passagens, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
             THEN round(TRY_CAST(replace(replace(t_passagens, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_passagens,
        CASE WHEN regexp_full_match(t_devolucao, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
             THEN round(TRY_CAST(replace(replace(t_devolucao, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_devolucao,
        CASE WHEN regexp_full_match(t_outros, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?')
             THEN round(TRY_CAST(replace(replace(t_outros, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_outros,
        count(*) OVER (PARTITION BY id_viagem) AS id_rows
    FROM cleaned
),
bounded AS (
    SELECT
        *,
        CASE WHEN abs(v_diarias) <= 99999999.99 THEN CAST(v_diarias AS DECIMAL(10, 2)) END AS valor_diarias,
        CASE WHEN abs(v_passagens) <= 99999999.99 THEN CAST(v_passagens AS DECIMAL(10, 2)) END AS valor_passagens,
        CASE WHEN abs(v_devolucao) <= 99999999.99 THEN CAST(v_devolucao AS DECIMAL(10, 2)) END AS valor_devolucao,
        CASE WHEN abs(v_outros) <= 99999999.99 THEN CAST(v_outros AS DECIMAL(10, 2)) END AS valor_outros_gastos
    FROM typed
)
SELECT
    id_viagem, num_proposta, situacao, viagem_urgente, cod_orgao_superior, nome_orgao_superior,
    nome_viajante, cargo, data_inicio, data_fim, destinos, motivo,
    valor_diarias, valor_passagens, valor_devolucao, valor_outros_gastos,
    CASE WHEN valor_diarias IS NULL AND valor_passagens IS NULL AND valor_devolucao IS NULL
              AND valor_outros_gastos IS NULL THEN NULL
         ELSE CAST(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)
                   - coalesce(valor_devolucao, 0) AS DECIMAL(12, 2)) END AS valor_total,
    CAST(data_fim - data_inicio + 1 AS INTEGER) AS duracao_dias
FROM bounded
WHERE id_viagem IS NOT NULL
  AND nome_orgao_superior IS NOT NULL
  AND id_rows = 1
  AND (valor_diarias IS NULL OR valor_diarias >= 0)
  AND length(id_viagem) <= 20
  AND coalesce(length(num_proposta), 0) <= 20
  AND coalesce(length(situacao), 0) <= 50
  AND coalesce(length(viagem_urgente), 0) <= 5
  AND coalesce(length(cod_orgao_superior), 0) <= 20
  AND length(nome_orgao_superior) <= 255
  AND coalesce(length(nome_viajante), 0) <= 255
  AND coalesce(length(cargo), 0) <= 255
  AND coalesce(length(destinos), 0) <= 4000
  AND coalesce(length(motivo), 0) <= 4000
  AND (t_inicio IS NULL OR data_inicio IS NOT NULL)
  AND (t_fim IS NULL OR data_fim IS NOT NULL)
  AND (t_diarias IS NULL OR valor_diarias IS NOT NULL)
  AND (t_passagens IS NULL OR valor_passagens IS NOT NULL)
  AND (t_devolucao IS NULL OR valor_devolucao IS NOT NULL)
  AND (t_outros IS NULL OR valor_outros_gastos IS NOT NULL)
