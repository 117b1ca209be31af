-- Trips whose legs claim more per-diem days than the trip lasts.
WITH l AS (
    SELECT id_viagem, count(*) AS legs, CAST(sum(coalesce(numero_diarias, 0)) AS DECIMAL(20, 2)) AS claimed
    FROM silver_trecho GROUP BY ALL
)
SELECT v.id_viagem, v.duracao_dias, l.legs, l.claimed
FROM silver_viagem v JOIN l USING (id_viagem)
WHERE v.duracao_dias IS NOT NULL AND l.claimed > v.duracao_dias
