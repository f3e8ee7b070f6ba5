SELECT a.idpessoa AS person_a, b.idpessoa AS person_b, count(*) AS shared_count,
       sum(a.balance)::DECIMAL(28, 2) AS shared_balance
FROM liability a JOIN liability b USING (numcda)
WHERE a.idpessoa < b.idpessoa
GROUP BY ALL
