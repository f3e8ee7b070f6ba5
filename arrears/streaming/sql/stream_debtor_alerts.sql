SELECT idpessoa, count(*) AS certificate_count, sum(amount)::DECIMAL(28, 2) AS total_balance
FROM (SELECT numcda, max(balance) AS amount FROM certificate_row WHERE balance > 0 GROUP BY numcda)
JOIN (SELECT DISTINCT numcda, idpessoa FROM debtor_links WHERE idpessoa IS NOT NULL) USING (numcda)
GROUP BY idpessoa
HAVING sum(amount) >= 100000
