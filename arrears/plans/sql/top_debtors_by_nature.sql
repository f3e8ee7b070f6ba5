SELECT name, (row_number() OVER (PARTITION BY name ORDER BY sum(balance) DESC, idpessoa))::INT AS debtor_rank,
       idpessoa, coalesce(descnome, 'Não Identificado') AS nome, count(*) AS certificate_count,
       sum(balance)::DECIMAL(28, 2) AS total_balance
FROM liability LEFT JOIN person USING (idpessoa)
WHERE balance > 0 AND category IS NOT NULL
GROUP BY name, idpessoa, descnome
QUALIFY debtor_rank <= 10
