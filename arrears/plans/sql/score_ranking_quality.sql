WITH ranked AS (
    SELECT anoinscricao AS ano, status_name IS NOT DISTINCT FROM 'Paga' AS paid,
           rank() OVER (PARTITION BY ano ORDER BY score) + (count(*) OVER (PARTITION BY ano, score) - 1) / 2 AS midrank
    FROM certificate
    WHERE score IS NOT NULL
)
SELECT ano, count(*) FILTER (paid) AS paid_count, count(*) FILTER (NOT paid) AS unpaid_count,
       (sum(midrank) FILTER (paid) - paid_count * (paid_count + 1) / 2) / nullif(paid_count * unpaid_count, 0) AS auc
FROM ranked
GROUP BY ano
