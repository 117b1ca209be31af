-- The ten most expensive accepted trips of every agency.
SELECT * FROM (
    SELECT nome_orgao_superior, CAST(row_number() OVER (PARTITION BY nome_orgao_superior ORDER BY valor_total DESC, id_viagem) AS INTEGER) AS rank,
           id_viagem, valor_total, nome_viajante, data_inicio
    FROM silver_viagem WHERE valor_total IS NOT NULL
) WHERE rank <= 10
