-- Ticket purchase lead time per trip agency.
WITH t AS (
    SELECT v.nome_orgao_superior, CAST(v.data_inicio - p.data_emissao AS INTEGER) AS lead
    FROM silver_passagem p JOIN silver_viagem v USING (id_viagem)
    WHERE p.data_emissao IS NOT NULL AND v.data_inicio IS NOT NULL
)
SELECT nome_orgao_superior, count(*) AS tickets, avg(CAST(lead AS DOUBLE)) AS avg_lead, min(lead) AS min_lead, max(lead) AS max_lead,
       count(*) FILTER (WHERE lead < 0) AS late, count(*) FILTER (WHERE lead >= 0 AND lead < 10) AS short_notice
FROM t GROUP BY ALL
