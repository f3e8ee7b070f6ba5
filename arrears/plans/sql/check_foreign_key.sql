SELECT table_name, column_name, missing_value, count(*) AS row_count
FROM (SELECT 'certificates', 'idnaturezadivida', idnaturezadivida
      FROM certificates ANTI JOIN debt_natures USING (idnaturezadivida)
      UNION ALL
      SELECT 'certificates', 'codsituacaocda', codsituacaocda
      FROM certificates ANTI JOIN debt_statuses USING (codsituacaocda)
      UNION ALL
      SELECT 'recovery_scores', 'numcda', numcda FROM recovery_scores ANTI JOIN certificates USING (numcda)
      UNION ALL
      SELECT 'debtor_links', 'numcda', numcda FROM debtor_links ANTI JOIN certificates USING (numcda)
      UNION ALL
      SELECT 'debtor_links', 'idpessoa', idpessoa FROM debtor_links ANTI JOIN person_row USING (idpessoa)
) unmatched(table_name, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
