SELECT coalesce(category, 'Outros') AS category, year(lapses_on)::INT AS lapse_year,
       lapses_on < DATE '2024-12-31' AS lapsed, count(*) AS certificate_count,
       sum(balance)::DECIMAL(28, 2) AS total_balance, sum(balance::DOUBLE * score) AS expected_amount
FROM (SELECT *, greatest(status_day, registration_day) + INTERVAL 5 YEAR AS lapses_on FROM certificate)
WHERE status_name = 'Cobrança' AND balance > 0
GROUP BY ALL
