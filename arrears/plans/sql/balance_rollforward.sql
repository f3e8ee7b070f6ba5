SELECT idnaturezadivida,
       coalesce(sum(opening), 0)::DECIMAL(28, 2) AS opening_balance,
       coalesce(sum(closing) FILTER (opening IS NULL), 0)::DECIMAL(28, 2) AS new_balance,
       sum(greatest(closing - opening, 0))::DECIMAL(28, 2) AS increases,
       sum(greatest(opening - closing, 0))::DECIMAL(28, 2) AS decreases,
       sum(closing)::DECIMAL(28, 2) AS closing_balance
FROM (SELECT last(idnaturezadivida ORDER BY version_no) AS idnaturezadivida,
             max(coalesce(balance, 0)) FILTER (NOT is_update) AS opening,
             last(coalesce(balance, 0) ORDER BY version_no)::DECIMAL(28, 2) AS closing
      FROM certificate_version
      GROUP BY numcda)
GROUP BY idnaturezadivida
