SELECT name, age_band, count(*) AS certificate_count, sum(balance)::DECIMAL(28, 2) AS total_balance,
       sum(balance)::DOUBLE / (sum(sum(balance)) OVER (PARTITION BY name))::DOUBLE AS balance_share
FROM (SELECT name, balance, 2025 - anoinscricao::BIGINT AS years,
             CASE WHEN years BETWEEN 0 AND 1 THEN '0-1' WHEN years BETWEEN 2 AND 5 THEN '2-5'
                  WHEN years BETWEEN 6 AND 10 THEN '6-10' WHEN years > 10 THEN '11+' ELSE 'unknown' END AS age_band
      FROM certificate
      WHERE status_name = 'Cobrança' AND balance > 0)
GROUP BY name, age_band
