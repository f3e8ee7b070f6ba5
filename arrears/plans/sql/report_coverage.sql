SELECT anoinscricao AS ano, count(*) AS fact_rows, count(id_natureza_sk) AS nature_rows,
       count(id_natureza_sk + id_situacao_sk) AS searchable_rows,
       coalesce(sum(balance) FILTER (id_natureza_sk IS NULL), 0)::DECIMAL(28, 2) AS hidden_balance
FROM fact
GROUP BY ano
