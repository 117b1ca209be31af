-- Legs that do not end where the next leg of the same trip starts.
WITH o AS (
    SELECT id_viagem, sequencia_trecho, destino_cidade, destino_uf,
           lead(sequencia_trecho) OVER w AS next_sequencia,
           lead(origem_cidade) OVER w AS next_origem_cidade,
           lead(origem_uf) OVER w AS next_origem_uf
    FROM silver_trecho WHERE sequencia_trecho IS NOT NULL
    WINDOW w AS (PARTITION BY id_viagem ORDER BY sequencia_trecho)
)
SELECT id_viagem, sequencia_trecho, next_sequencia, destino_cidade, destino_uf, next_origem_cidade, next_origem_uf
FROM o
WHERE next_sequencia IS NOT NULL
  AND (destino_cidade IS DISTINCT FROM next_origem_cidade OR destino_uf IS DISTINCT FROM next_origem_uf)
