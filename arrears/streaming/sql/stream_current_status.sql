SELECT numcda, codsituacaocda, balance, status_time, count(*) OVER (PARTITION BY numcda) AS update_count
FROM usable_update
QUALIFY row_number() OVER (PARTITION BY numcda ORDER BY status_time DESC, src_pos DESC) = 1
