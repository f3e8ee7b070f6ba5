SELECT category, n AS certificate_count, sum(balance)::DECIMAL(28, 2) AS total_balance,
       sum(balance::DECIMAL(30, 2) * (2 * place - n - 1))::DOUBLE / n / sum(balance)::DOUBLE AS gini,
       (sum(balance) FILTER (place > n - ceil(n / 100)))::DOUBLE / sum(balance)::DOUBLE AS top_share
FROM (SELECT category, balance, row_number() OVER (PARTITION BY category ORDER BY balance) AS place,
             count(*) OVER (PARTITION BY category) AS n
      FROM certificate
      WHERE balance > 0 AND category IS NOT NULL)
GROUP BY category, n
