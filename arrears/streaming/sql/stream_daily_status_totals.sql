SELECT status_day, status_name, count(*) AS update_count, sum(balance)::DECIMAL(28, 2) AS total_balance,
       count(*) FILTER (received_at::DATE - status_day > 1) AS late_count
FROM usable_update LEFT JOIN status ON codsituacaocda IS NOT DISTINCT FROM status_code
GROUP BY status_day, status_name
