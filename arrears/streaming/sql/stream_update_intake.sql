SELECT src_pos, numcda,
       CASE WHEN numcda IS NULL THEN 'no_number' WHEN anoinscricao IS NULL THEN 'no_year'
            WHEN status_day IS NULL THEN 'bad_date' WHEN overflows THEN 'bad_balance' ELSE 'accepted' END AS outcome,
       (received_at::DATE - status_day)::INT AS delay_days
FROM update_row
