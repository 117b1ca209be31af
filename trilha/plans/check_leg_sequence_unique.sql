-- (trip, leg number) pairs on two or more typed legs, orphans included.
SELECT id_viagem, sequencia_trecho, count(*) AS occurrences
FROM silver_trecho_rows
WHERE id_viagem IS NOT NULL AND sequencia_trecho IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
