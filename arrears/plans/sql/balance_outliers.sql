SELECT numcda, idnaturezadivida, anoinscricao, balance,
       quantile_disc(balance, 0.25) OVER peers AS q1, quantile_disc(balance, 0.75) OVER peers AS q3
FROM certificate
WHERE balance > 0
WINDOW peers AS (PARTITION BY idnaturezadivida, anoinscricao)
QUALIFY balance > q3 + 3 * (q3::DECIMAL(28, 2) - q1)
