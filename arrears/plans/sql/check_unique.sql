SELECT table_name, key_value, count(*) AS row_count,
       count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (src_pos)))) AS variants, min(src_pos) AS first_src_pos
FROM (SELECT 'certificates' AS table_name, numcda AS key_value, * FROM certificates
      UNION ALL BY NAME SELECT 'recovery_scores' AS table_name, numcda AS key_value, * FROM recovery_scores
      UNION ALL BY NAME SELECT 'individuals' AS table_name, idpessoa AS key_value, * FROM individuals
      UNION ALL BY NAME SELECT 'companies' AS table_name, idpessoa AS key_value, * FROM companies
      UNION ALL BY NAME SELECT 'debt_natures' AS table_name, idnaturezadivida AS key_value, * FROM debt_natures
      UNION ALL BY NAME SELECT 'debt_statuses' AS table_name, codsituacaocda AS key_value, * FROM debt_statuses)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
