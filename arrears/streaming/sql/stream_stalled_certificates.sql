SELECT numcda, status_day AS idle_since, resumed_on,
       (coalesce(resumed_on, DATE '2025-12-31') - status_day)::INT AS idle_days
FROM (SELECT *, lead(status_day) OVER (PARTITION BY numcda ORDER BY status_time, src_pos) AS resumed_on
      FROM usable_update)
LEFT JOIN status ON codsituacaocda IS NOT DISTINCT FROM status_code
WHERE idle_days > 90 AND coalesce(status_name, '') NOT IN ('Paga', 'Cancelada')
