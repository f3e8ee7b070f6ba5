SELECT name, count(*) AS quantidade, sum(balance)::DECIMAL(28, 2) AS saldo
FROM fact
WHERE id_natureza_sk IS NOT NULL
GROUP BY name
