SELECT idpessoa, numcda,
       CASE WHEN NOT time_barred THEN (row_number() OVER in_order - 1) // 50 + 1 END AS filing_no,
       time_barred, anoinscricao, balance,
       (sum(balance) FILTER (NOT time_barred) OVER (PARTITION BY idpessoa))::DECIMAL(28, 2) AS claimable_total
FROM (SELECT *, (greatest(status_day, registration_day) + INTERVAL 5 YEAR < DATE '2024-12-31') IS TRUE AS time_barred
      FROM liability
      WHERE status_name = 'Cobrança' AND balance > 0)
WINDOW in_order AS (PARTITION BY idpessoa, time_barred ORDER BY anoinscricao NULLS LAST, numcda)
QUALIFY claimable_total >= 10000
