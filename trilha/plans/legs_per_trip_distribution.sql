-- Accepted trips by their number of accepted legs.
SELECT CAST(coalesce(l.legs, 0) AS BIGINT) AS legs, count(*) AS trips
FROM silver_viagem v LEFT JOIN (SELECT id_viagem, count(*) AS legs FROM silver_trecho GROUP BY ALL) l USING (id_viagem)
GROUP BY 1
