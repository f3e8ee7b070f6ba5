SELECT name, count(*) AS certificate_count, sum(balance)::DECIMAL(28, 2) AS total_balance,
       coalesce(sum(balance) FILTER (score IS NULL), 0)::DECIMAL(28, 2) AS unscored_balance,
       sum(balance::DOUBLE * score) AS expected_amount,
       expected_amount / (sum(balance) FILTER (score IS NOT NULL))::DOUBLE AS expected_rate
FROM certificate
WHERE status_name = 'Cobrança' AND balance > 0
GROUP BY name
