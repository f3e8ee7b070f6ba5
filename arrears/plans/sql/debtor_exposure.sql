SELECT idpessoa, count(*) AS certificate_count, count(*) FILTER (debtors > 1) AS shared_count,
       sum(balance)::DECIMAL(28, 2) AS full_balance,
       (sum(cents // debtors + (place <= cents % debtors)::INT)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2)
           AS apportioned_balance
FROM (SELECT idpessoa, balance, (balance::DECIMAL(28, 2) * 100)::BIGINT AS cents,
             count(*) OVER (PARTITION BY numcda) AS debtors,
             row_number() OVER (PARTITION BY numcda ORDER BY idpessoa) AS place
      FROM liability
      WHERE balance > 0)
GROUP BY idpessoa
