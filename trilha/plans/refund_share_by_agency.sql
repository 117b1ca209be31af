-- Refunds as a share of gross spending, per agency.
WITH s AS (
    SELECT nome_orgao_superior,
           CAST(sum(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0) + coalesce(valor_outros_gastos, 0)) AS DECIMAL(22, 2)) AS gross,
           CAST(sum(coalesce(valor_devolucao, 0)) AS DECIMAL(22, 2)) AS refunds
    FROM silver_viagem GROUP BY ALL
)
SELECT nome_orgao_superior, gross, refunds, CASE WHEN gross <> 0 THEN CAST(refunds AS DOUBLE) / CAST(gross AS DOUBLE) END AS refund_share FROM s
