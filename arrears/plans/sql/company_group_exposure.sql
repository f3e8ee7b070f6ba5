SELECT cnpj_root, count(DISTINCT idpessoa) AS debtor_count, count(DISTINCT numcda) AS certificate_count,
       (sum(balance) FILTER (mention = 1))::DECIMAL(28, 2) AS total_balance
FROM (SELECT numcnpj // 1000000 AS cnpj_root, idpessoa, numcda, balance,
             row_number() OVER (PARTITION BY cnpj_root, numcda) AS mention
      FROM liability JOIN person USING (idpessoa)
      WHERE numcnpj > 0)
GROUP BY cnpj_root
