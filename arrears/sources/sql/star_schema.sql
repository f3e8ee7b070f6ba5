debtor_dimension AS (
    SELECT row_number() OVER (ORDER BY first_link) AS id_devedor_sk, id_pessoa_nk,
           coalesce(descnome, 'Não Identificado') AS nome,
           coalesce(numcpf, numcnpj)::VARCHAR AS documento,
           CASE WHEN numcpf IS NULL THEN 'PJ' ELSE 'PF' END AS tipo_pessoa
    FROM (SELECT idpessoa AS id_pessoa_nk, min(src_pos) AS first_link FROM debtor_links GROUP BY ALL)
    LEFT JOIN person ON id_pessoa_nk IS NOT DISTINCT FROM idpessoa
),
nature_dimension AS (SELECT *, (row_number() OVER (ORDER BY nature_pos))::INT AS id_natureza_sk FROM nature),
status_dimension AS (SELECT *, (row_number() OVER (ORDER BY status_pos))::INT AS id_situacao_sk FROM status),
calendar_dimension AS (
    SELECT strftime(d, '%Y%m%d')::INT AS id_tempo_sk, d::DATE AS data_completa, year(d)::INT AS ano,
           quarter(d)::INT AS trimestre, month(d)::INT AS mes, dayname(d) AS dia_da_semana
    FROM (SELECT unnest(generate_series(min(least(status_day, registration_day)),
                                        max(greatest(status_day, registration_day)), INTERVAL 1 DAY)) AS d
          FROM certificate_row)
    UNION ALL
    SELECT -1, NULL, -1, -1, -1, 'Desconhecido'
),
-- Every row of the extract and the feed, once per pairing of its scores and links.
pairing AS NOT MATERIALIZED (
    SELECT c.*, n.*, t.*, d.*, s.src_pos AS score_pos, l.src_pos AS link_pos,
           c.numcda AS num_cda_nk,
           coalesce(strftime(registration_day, '%Y%m%d')::INT, -1) AS id_tempo_cadastro_sk,
           anoinscricao AS ano_inscricao,
           balance AS valor_saldo,
           nullif(probrecuperacao, 'NaN'::DOUBLE) AS prob_recuperacao,
           codfasecobranca AS cod_fase_cobranca,
           coalesce(valsaldo < 0, false) AS flag_saldo_negativo
    FROM (SELECT * FROM certificate_row UNION ALL SELECT * FROM update_row) c
    LEFT JOIN recovery_scores s ON s.numcda = c.numcda
    LEFT JOIN debtor_links l ON l.numcda = c.numcda
    LEFT JOIN debtor_dimension d ON l.idpessoa IS NOT DISTINCT FROM id_pessoa_nk
    LEFT JOIN nature_dimension n ON idnaturezadivida IS NOT DISTINCT FROM nature_id
    LEFT JOIN status_dimension t ON codsituacaocda IS NOT DISTINCT FROM status_code
),
fact AS (
    SELECT *, row_number() OVER (ORDER BY src_pos, score_pos, link_pos) AS id_divida_ativa
    FROM pairing
    WHERE NOT is_update
),
searchable AS (
    SELECT id_divida_ativa, ano_inscricao, num_cda_nk, valor_saldo,
           TRY_CAST(2025 - ano_inscricao::BIGINT AS INT) AS qtde_anos_idade_cda,
           status_code AS agrupamento_situacao, name AS natureza, prob_recuperacao AS score
    FROM fact
    WHERE id_natureza_sk IS NOT NULL AND id_situacao_sk IS NOT NULL
),
balance_bucket AS (
    SELECT category, bucket_no, count(*) AS row_count, min(balance) AS min_balance, max(balance) AS max_balance,
           sum(balance)::DECIMAL(28, 2) AS bucket_balance,
           (sum(sum(balance)) OVER (PARTITION BY category ORDER BY bucket_no))::DECIMAL(28, 2) AS running_balance,
           (sum(sum(balance)) OVER (PARTITION BY category))::DECIMAL(28, 2) AS category_balance
    FROM (SELECT category, balance, (ntile(100) OVER (PARTITION BY category ORDER BY balance))::INT AS bucket_no
          FROM fact
          WHERE balance > 0 AND category IS NOT NULL)
    GROUP BY category, bucket_no
)
