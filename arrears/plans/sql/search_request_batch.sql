WITH request AS (
    SELECT request_id, minsaldo, maxsaldo, minano, maxano, nullif(numcda, '') AS number_text,
           nullif(natureza, '') AS nature_text, coalesce(sort_by, 'ano') AS sort_column,
           coalesce(sort_order, 'desc') AS direction, coalesce(page_limit, 100) AS page_size,
           coalesce(page_offset, 0)::BIGINT AS skipped
    FROM search_requests
    WHERE page_size BETWEEN 1 AND 500 AND skipped >= 0 AND sort_column IN ('ano', 'valor')
      AND direction IN ('asc', 'desc') AND (number_text IS NULL OR regexp_full_match(number_text, ' *[+-]?\d+ *'))
),
matched AS (
    SELECT *, CASE sort_column WHEN 'ano' THEN ano_inscricao ELSE valor_saldo END AS sort_value
    FROM request JOIN searchable
      ON (number_text IS NULL OR num_cda_nk = TRY_CAST(number_text AS BIGINT))
     AND (minsaldo IS NULL OR valor_saldo::DOUBLE >= minsaldo) AND (maxsaldo IS NULL OR valor_saldo::DOUBLE <= maxsaldo)
     AND (minano IS NULL OR ano_inscricao >= minano) AND (maxano IS NULL OR ano_inscricao <= maxano)
     AND (nature_text IS NULL OR natureza ILIKE '%' || nature_text || '%' ESCAPE '\')
)
SELECT request_id,
       row_number() OVER (PARTITION BY request_id
                          ORDER BY CASE direction WHEN 'asc' THEN sort_value END NULLS LAST,
                                   CASE direction WHEN 'desc' THEN sort_value END DESC NULLS FIRST,
                                   id_divida_ativa) AS row_no,
       num_cda_nk, valor_saldo, qtde_anos_idade_cda, agrupamento_situacao, natureza, score
FROM matched
QUALIFY row_no BETWEEN skipped + 1 AND skipped + page_size
