-- Every raw leg typed, with its row-rule verdict, for DuckDB (orphans included).
WITH cleaned AS (
    SELECT
        nullif(trim(identificador_processo_viagem, ' ' || chr(9) || chr(13) || chr(10)), '') AS id_viagem,
        nullif(trim(sequencia_trecho, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_seq,
        nullif(trim(origem_data, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_orig,
        nullif(trim(destino_data, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_dest,
        nullif(trim(origem_uf, ' ' || chr(9) || chr(13) || chr(10)), '') AS origem_uf,
        nullif(trim(origem_cidade, ' ' || chr(9) || chr(13) || chr(10)), '') AS origem_cidade,
        nullif(trim(destino_uf, ' ' || chr(9) || chr(13) || chr(10)), '') AS destino_uf,
        nullif(trim(destino_cidade, ' ' || chr(9) || chr(13) || chr(10)), '') AS destino_cidade,
        nullif(trim(meio_transporte, ' ' || chr(9) || chr(13) || chr(10)), '') AS meio_transporte,
        nullif(trim(numero_diarias, ' ' || chr(9) || chr(13) || chr(10)), '') AS t_diarias
    FROM raw_trecho
),
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(t_seq, '[+-]?[0-9]+') THEN TRY_CAST(t_seq AS INTEGER) END AS sequencia_trecho,
        CASE WHEN regexp_full_match(t_orig, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(t_orig, '%d/%m/%Y') AS DATE) END AS origem_data,
        CASE WHEN regexp_full_match(t_dest, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(t_dest, '%d/%m/%Y') AS DATE) END AS destino_data,
        CASE WHEN regexp_full_match(t_diarias, '-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)(,[0-9]+)?') THEN round(TRY_CAST(replace(replace(t_diarias, '.', ''), ',', '.') AS DECIMAL(38, 18)), 2) END AS v_diarias
    FROM cleaned
),
bounded AS (SELECT *, CASE WHEN abs(v_diarias) <= 99999999.99 THEN CAST(v_diarias AS DECIMAL(10, 2)) END AS numero_diarias FROM typed)
SELECT
    id_viagem, sequencia_trecho, origem_data, origem_uf, origem_cidade, destino_data, destino_uf,
    destino_cidade, meio_transporte, numero_diarias,
    (id_viagem IS NOT NULL
     AND (numero_diarias IS NULL OR numero_diarias >= 0)
     AND (t_seq IS NULL OR sequencia_trecho IS NOT NULL)
     AND (t_orig IS NULL OR origem_data IS NOT NULL)
     AND (t_dest IS NULL OR destino_data IS NOT NULL)
     AND (t_diarias IS NULL OR numero_diarias IS NOT NULL)
     AND length(id_viagem) <= 20
     AND coalesce(length(origem_uf), 0) <= 40
     AND coalesce(length(origem_cidade), 0) <= 80
     AND coalesce(length(destino_uf), 0) <= 40
     AND coalesce(length(destino_cidade), 0) <= 80
     AND coalesce(length(meio_transporte), 0) <= 50
    ) AS row_ok
FROM bounded
