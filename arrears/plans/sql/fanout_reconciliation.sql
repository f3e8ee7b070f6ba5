SELECT name,
       count(*) FILTER (is_first) AS certificate_count,
       coalesce(sum(balance) FILTER (is_first), 0)::DECIMAL(28, 2) AS certificate_balance,
       count(*) AS source_rows,
       coalesce(sum(balance), 0)::DECIMAL(28, 2) AS source_balance,
       sum(facts)::BIGINT AS fact_rows,
       coalesce(sum(repeated), 0)::DECIMAL(28, 2) AS fact_balance,
       (fact_balance - certificate_balance)::DECIMAL(28, 2) AS overstated_balance
FROM (SELECT name, balance, src_pos IN (SELECT src_pos FROM first_row) AS is_first, count(*) AS facts,
             sum(balance) AS repeated
      FROM fact
      WHERE id_natureza_sk IS NOT NULL
      GROUP BY src_pos, name, balance)
GROUP BY name
