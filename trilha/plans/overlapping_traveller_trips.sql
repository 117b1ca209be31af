-- Pairs of accepted trips by the same named traveller whose periods overlap.
WITH t AS (
    SELECT id_viagem, nome_viajante, data_inicio, data_fim FROM silver_viagem
    WHERE data_inicio IS NOT NULL AND data_fim IS NOT NULL AND nome_viajante IS NOT NULL
      AND data_fim >= data_inicio AND lower(nome_viajante) <> lower('Informações protegidas por sigilo')
)
SELECT a.nome_viajante, a.id_viagem AS id_a, b.id_viagem AS id_b,
       CAST(least(a.data_fim, b.data_fim) - greatest(a.data_inicio, b.data_inicio) + 1 AS INTEGER) AS overlap_days
FROM t a JOIN t b ON a.nome_viajante = b.nome_viajante AND a.id_viagem < b.id_viagem
WHERE a.data_inicio <= b.data_fim AND b.data_inicio <= a.data_fim
