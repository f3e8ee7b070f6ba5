SELECT table_name, column_name, src_pos, length(name)::INT AS text_length, NULL::DOUBLE AS amount
FROM (SELECT 'individuals', 'descnome', src_pos, descnome, 255 FROM individuals
      UNION ALL SELECT 'companies', 'descnome', src_pos, descnome, 255 FROM companies
      UNION ALL SELECT 'debt_natures', 'nomnaturezadivida', src_pos, nomnaturezadivida, 100 FROM debt_natures
      UNION ALL SELECT 'debt_statuses', 'nomsituacaocda', src_pos, nomsituacaocda, 100 FROM debt_statuses
) texts(table_name, column_name, src_pos, name, allowed)
WHERE length(name) > allowed
UNION
SELECT if(is_update, 'certificate_updates', 'certificates'), 'valsaldo', src_pos, NULL, valsaldo
FROM typed_row
WHERE overflows
