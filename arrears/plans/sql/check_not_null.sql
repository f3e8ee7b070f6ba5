SELECT 'certificates' AS table_name, 'numcda' AS column_name, count(*) AS row_count,
       count(*) - count(numcda) AS null_count, min(src_pos) FILTER (numcda IS NULL) AS first_src_pos
FROM certificates
UNION ALL
SELECT 'certificates', 'anoinscricao', count(*), count(*) - count(anoinscricao),
       min(src_pos) FILTER (anoinscricao IS NULL)
FROM certificates
UNION ALL
SELECT 'certificate_updates', 'numcda', count(*), count(*) - count(numcda), min(src_pos) FILTER (numcda IS NULL)
FROM certificate_updates
UNION ALL
SELECT 'certificate_updates', 'anoinscricao', count(*), count(*) - count(anoinscricao),
       min(src_pos) FILTER (anoinscricao IS NULL)
FROM certificate_updates
UNION ALL
SELECT 'recovery_scores', 'numcda', count(*), count(*) - count(numcda), min(src_pos) FILTER (numcda IS NULL)
FROM recovery_scores
UNION ALL
SELECT 'debtor_links', 'numcda', count(*), count(*) - count(numcda), min(src_pos) FILTER (numcda IS NULL)
FROM debtor_links
UNION ALL
SELECT 'debtor_links', 'idpessoa', count(*), count(*) - count(idpessoa), min(src_pos) FILTER (idpessoa IS NULL)
FROM debtor_links
UNION ALL
SELECT 'individuals', 'idpessoa', count(*), count(*) - count(idpessoa), min(src_pos) FILTER (idpessoa IS NULL)
FROM individuals
UNION ALL
SELECT 'companies', 'idpessoa', count(*), count(*) - count(idpessoa), min(src_pos) FILTER (idpessoa IS NULL)
FROM companies
UNION ALL
SELECT 'debt_natures', 'idnaturezadivida', count(*), count(*) - count(idnaturezadivida),
       min(src_pos) FILTER (idnaturezadivida IS NULL)
FROM debt_natures
UNION ALL
SELECT 'debt_statuses', 'codsituacaocda', count(*), count(*) - count(codsituacaocda),
       min(src_pos) FILTER (codsituacaocda IS NULL)
FROM debt_statuses
