SELECT grouping(category, status_name, ano)::INT AS rolled_up, category, status_name, ano,
       count(*) AS certificate_count, sum(balance)::DECIMAL(28, 2) AS total_balance
FROM (SELECT coalesce(category, 'Outros') AS category, status_name, anoinscricao AS ano, balance FROM certificate)
GROUP BY CUBE (category, status_name, ano)
HAVING count(*) > 0
