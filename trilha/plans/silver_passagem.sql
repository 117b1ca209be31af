-- Accepted typed tickets from raw_passagem (identity column omitted), for DuckDB.
WITH cleaned AS (
    SELECT
        nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id_viagem,
        nullif(trim(meio_transporte, ' ' || chr(9) || chr(13) || chr(10)), '') AS meio_transporte,
        nullif(trim(pais_origem_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS pais_origem_ida,
        nullif(trim(uf_origem_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS uf_origem_ida,
        nullif(trim(cidade_origem_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS cidade_origem_ida,
        nullif(trim(pais_destino_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS pais_destino_ida,
        nullif(trim(uf_destino_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS uf_destino_ida,
        nullif(trim(cidade_destino_ida, ' ' || chr(9) || chr(13) || chr(10)), '') AS cidade_destino_ida,
        nullif(trim(valor_passagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_fare,
        nullif(trim(taxa_servico, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_fee,
        nullif(trim(data_emissao_compra, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_issue
    FROM raw_passagem
),
typed AS (
    SELECT *, CASE WHEN regexp_full_match(t_fare, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?') THEN round(TRY_CAST(replace(replace(t_fare, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_fare, CASE WHEN regexp_full_match(t_fee, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?') THEN round(TRY_CAST(replace(replace(t_fee, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_fee, CASE WHEN regexp_full_match(t_issue, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(t_issue, '%d/%m/%Y') AS DATE) END AS data_emissao
    FROM cleaned
),
bounded AS (SELECT *, CASE WHEN abs(v_fare) <= 99999999.99 THEN CAST(v_fare AS DECIMAL(10, 2)) END AS valor_passagem, CASE WHEN abs(v_fee) <= 99999999.99 THEN CAST(v_fee AS DECIMAL(10, 2)) END AS taxa_servico FROM typed)
SELECT id_viagem, meio_transporte, pais_origem_ida, uf_origem_ida, cidade_origem_ida, pais_destino_ida, uf_destino_ida, cidade_destino_ida, valor_passagem, taxa_servico, data_emissao
FROM bounded
WHERE id_viagem IS NOT NULL
  AND (valor_passagem IS NULL OR valor_passagem >= 0)
  AND (taxa_servico IS NULL OR taxa_servico >= 0)
  AND (t_fare IS NULL OR valor_passagem IS NOT NULL)
  AND (t_fee IS NULL OR taxa_servico IS NOT NULL)
  AND (t_issue IS NULL OR data_emissao IS NOT NULL)
  AND length(id_viagem) <= 20
  AND coalesce(length(meio_transporte), 0) <= 50
  AND coalesce(length(pais_origem_ida), 0) <= 60
  AND coalesce(length(uf_origem_ida), 0) <= 40
  AND coalesce(length(cidade_origem_ida), 0) <= 80
  AND coalesce(length(pais_destino_ida), 0) <= 60
  AND coalesce(length(uf_destino_ida), 0) <= 40
  AND coalesce(length(cidade_destino_ida), 0) <= 80
  AND id_viagem IN (SELECT id_viagem FROM silver_viagem)
