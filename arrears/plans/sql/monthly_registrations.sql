WITH registered AS (SELECT numcda, balance, date_trunc('month', registration_day) AS m FROM certificate)
SELECT m::DATE AS month_start, count(numcda) AS certificate_count,
       coalesce(sum(balance), 0)::DECIMAL(28, 2) AS total_balance,
       (sum(count(numcda)) OVER (ORDER BY m))::BIGINT AS running_count,
       lag(count(numcda), 12) OVER (ORDER BY m) AS prior_year_count
FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM registered)
LEFT JOIN registered USING (m)
GROUP BY m
