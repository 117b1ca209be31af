-- Trips whose accepted leg numbers do not run 1..n.
SELECT id_viagem, count(*) AS legs, min(sequencia_trecho) AS min_seq, max(sequencia_trecho) AS max_seq
FROM silver_trecho WHERE sequencia_trecho IS NOT NULL GROUP BY ALL
HAVING min(sequencia_trecho) <> 1 OR max(sequencia_trecho) <> count(*)
