SELECT row_number() OVER newest_first AS row_no, (row_number() OVER newest_first - 1) // 500 + 1 AS page_no,
       * EXCLUDE (id_divida_ativa, ano_inscricao)
FROM searchable
WINDOW newest_first AS (ORDER BY ano_inscricao DESC NULLS FIRST, id_divida_ativa)
