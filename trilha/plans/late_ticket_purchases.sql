-- Tickets bought after their trip had started.
SELECT p.id_viagem, v.nome_orgao_superior, p.data_emissao, v.data_inicio, CAST(p.data_emissao - v.data_inicio AS INTEGER) AS days_late
FROM silver_passagem p JOIN silver_viagem v USING (id_viagem)
WHERE p.data_emissao > v.data_inicio
