-- Accepted legs dated outside their trip.
SELECT l.id_viagem, l.sequencia_trecho, l.origem_data, l.destino_data, v.data_inicio, v.data_fim
FROM silver_trecho l JOIN silver_viagem v USING (id_viagem)
WHERE coalesce(l.origem_data < v.data_inicio OR l.destino_data > v.data_fim, false)
