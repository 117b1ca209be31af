-- Raw trips per cleaned agency name and how many the trip rules reject.
WITH counts AS (
    SELECT nullif(trim(nome_orgao_superior, ' ' || chr(9) || chr(13) || chr(10)), '') AS nome_orgao_superior,
           count(*) AS raw_trips
    FROM raw_viagem GROUP BY 1
),
ok AS (SELECT nome_orgao_superior, count(*) AS accepted FROM silver_viagem GROUP BY ALL)
SELECT c.nome_orgao_superior, c.raw_trips, c.raw_trips - coalesce(ok.accepted, 0) AS rejected,
       CAST(c.raw_trips - coalesce(ok.accepted, 0) AS DOUBLE) / c.raw_trips AS rejected_share
FROM counts c LEFT JOIN ok ON c.nome_orgao_superior IS NOT DISTINCT FROM ok.nome_orgao_superior
