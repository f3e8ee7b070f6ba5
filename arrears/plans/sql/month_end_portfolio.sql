SELECT month_end, codsituacaocda, count(*) AS certificate_count, sum(balance)::DECIMAL(28, 2) AS total_balance
FROM (SELECT month_end, codsituacaocda, balance
      FROM certificate_version
      JOIN (SELECT last_day(make_date(2025, m, 1)) AS month_end FROM range(1, 13) months(m))
        ON status_day IS NULL OR status_day <= month_end
      QUALIFY version_no = max(version_no) OVER (PARTITION BY numcda, month_end))
GROUP BY month_end, codsituacaocda
