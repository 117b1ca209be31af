-- Trips more than three population standard deviations above their agency's mean.
WITH s AS (
    SELECT nome_orgao_superior, avg(CAST(valor_total AS DOUBLE)) AS agency_mean, stddev_pop(CAST(valor_total AS DOUBLE)) AS agency_stddev
    FROM silver_viagem WHERE valor_total IS NOT NULL GROUP BY ALL
)
SELECT v.id_viagem, v.nome_orgao_superior, v.valor_total, s.agency_mean, s.agency_stddev
FROM silver_viagem v JOIN s USING (nome_orgao_superior)
WHERE CAST(v.valor_total AS DOUBLE) > s.agency_mean + 3 * s.agency_stddev
