WITH listed AS (
    SELECT table_name, unnest(names) AS column_name FROM (VALUES
        ('certificates', ['numcda', 'anoinscricao', 'idnaturezadivida', 'codsituacaocda', 'datsituacao',
            'datcadastramento', 'codfasecobranca', 'valsaldo']),
        ('recovery_scores', ['numcda', 'probrecuperacao']),
        ('debtor_links', ['numcda', 'idpessoa']),
        ('individuals', ['idpessoa', 'descnome', 'numcpf']),
        ('companies', ['idpessoa', 'descnome', 'numcnpj']),
        ('debt_natures', ['idnaturezadivida', 'nomnaturezadivida', 'descnaturezadivida']),
        ('debt_statuses', ['codsituacaocda', 'nomsituacaocda', 'codsituacaofiscal', 'codfasecobranca',
            'codexigibilidade', 'tiposituacao'])
    ) AS each_table (table_name, names)
), stacked AS (
    SELECT *, false AS is_new FROM prior_extract
    UNION ALL BY NAME SELECT *, 'certificates' AS source_table, true AS is_new FROM certificates
    UNION ALL BY NAME SELECT *, 'recovery_scores' AS source_table, true AS is_new FROM recovery_scores
    UNION ALL BY NAME SELECT *, 'debtor_links' AS source_table, true AS is_new FROM debtor_links
    UNION ALL BY NAME SELECT *, 'individuals' AS source_table, true AS is_new FROM individuals
    UNION ALL BY NAME SELECT *, 'companies' AS source_table, true AS is_new FROM companies
    UNION ALL BY NAME SELECT *, 'debt_natures' AS source_table, true AS is_new FROM debt_natures
    UNION ALL BY NAME SELECT *, 'debt_statuses' AS source_table, true AS is_new FROM debt_statuses
), cell AS (
    SELECT source_table AS table_name, column_name, is_new,
           column_name IN ('valsaldo', 'probrecuperacao') AS is_real,
           column_name SIMILAR TO '(dat|desc|nom|tipo).*' AS is_text,
           if(is_real OR is_text, NULL, raw)::BIGINT AS whole,
           nullif(if(is_real, raw, NULL)::DOUBLE, 'NaN'::DOUBLE) AS amount,
           if(is_text, raw, NULL) AS words,
           whole IS NOT NULL OR amount IS NOT NULL OR words IS NOT NULL AS is_filled
    FROM (SELECT source_table, is_new, COLUMNS(* EXCLUDE (src_pos, source_table, is_new))::VARCHAR FROM stacked)
         UNPIVOT INCLUDE NULLS (raw FOR column_name IN (COLUMNS(* EXCLUDE (source_table, is_new))))
), shifted AS (
    SELECT *, abs(count(*) FILTER (is_filled AND is_new) OVER so_far
                  / nullif(count(*) FILTER (is_filled AND is_new) OVER own, 0)
                  - count(*) FILTER (is_filled AND NOT is_new) OVER so_far
                  / nullif(count(*) FILTER (is_filled AND NOT is_new) OVER own, 0)) AS shift,
           dense_rank() OVER so_far AS value_no
    FROM cell
    WINDOW own AS (PARTITION BY table_name, column_name), so_far AS (own ORDER BY whole, amount, words)
)
SELECT table_name, column_name,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new AND NOT is_filled) AS old_nulls,
       count(*) FILTER (is_new AND NOT is_filled) AS new_nulls,
       count(DISTINCT value_no) FILTER (NOT is_new AND is_filled) AS old_distinct,
       count(DISTINCT value_no) FILTER (is_new AND is_filled) AS new_distinct, max(shift) AS max_shift
FROM listed LEFT JOIN shifted USING (table_name, column_name)
GROUP BY ALL
