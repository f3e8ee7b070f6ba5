SELECT idpessoa, total_balance, row_number() OVER largest_first AS debtor_rank,
       (sum(total_balance) OVER largest_first)::DOUBLE / (sum(total_balance) OVER ())::DOUBLE AS cumulative_share
FROM (SELECT idpessoa, sum(balance)::DECIMAL(28, 2) AS total_balance FROM liability WHERE balance > 0 GROUP BY ALL)
WINDOW largest_first AS (ORDER BY total_balance DESC, idpessoa)
