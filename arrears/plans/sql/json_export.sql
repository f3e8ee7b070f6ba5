SELECT num_cda_nk, valor_saldo, qtde_anos_idade_cda, agrupamento_situacao, natureza,
       CASE WHEN isfinite(score) THEN score END AS score, 6 AS field_count
FROM searchable
