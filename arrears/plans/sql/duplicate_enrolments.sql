SELECT later.numcda, min(earlier.numcda) AS duplicate_of, balance
FROM liability later JOIN liability earlier USING (idpessoa, idnaturezadivida, anoinscricao, balance)
WHERE earlier.numcda < later.numcda AND balance > 0
GROUP BY ALL
