SELECT idpessoa, numcda, row_number() OVER oldest_first AS line_no, anoinscricao, balance,
       coalesce(sum(balance) OVER oldest_first, 0)::DECIMAL(28, 2) AS running_balance
FROM liability
WINDOW oldest_first AS (PARTITION BY idpessoa ORDER BY anoinscricao NULLS LAST, numcda)
