-- The rows of the extract and of the feed, with their money and dates converted.
typed_row AS NOT MATERIALIZED (
    SELECT *,
           CASE WHEN abs(valsaldo) < 0.001 THEN 0 ELSE TRY_CAST(valsaldo::VARCHAR AS DECIMAL(18, 2)) END AS balance,
           coalesce(abs(valsaldo) >= 1e16 AND NOT isnan(valsaldo), false) AS overflows,
           times[1] AS status_time,
           times[1]::DATE AS status_day,
           times[2]::DATE AS registration_day
    FROM (
        SELECT *,
               [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
                      AND t[1:10] BETWEEN '1677-09-21' AND '2262-04-11'
                     THEN TRY_CAST(t AS TIMESTAMP) END
                FOR t IN [datsituacao, datcadastramento]] AS times
        FROM (SELECT *, false AS is_update FROM certificates
              UNION ALL BY NAME
              SELECT *, true AS is_update FROM certificate_updates)
    )
),
certificate_row AS (SELECT * FROM typed_row WHERE NOT is_update),
update_row AS (SELECT DISTINCT * FROM typed_row WHERE is_update),
nature AS (
    SELECT src_pos AS nature_pos, idnaturezadivida AS nature_id, nomnaturezadivida AS name,
           CASE WHEN starts_with(lower(name), 'iptu') THEN 'IPTU'
                WHEN starts_with(lower(name), 'iss') THEN 'ISS'
                WHEN contains(lower(name), 'multa') THEN 'Multas'
                WHEN starts_with(lower(name), 'itbi') THEN 'ITBI'
                WHEN contains(lower(name), 'taxa') THEN 'Taxas'
                ELSE 'Outros' END AS category
    FROM debt_natures
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY idnaturezadivida)
),
status AS (
    SELECT src_pos AS status_pos, codsituacaocda AS status_code, nomsituacaocda AS status_name
    FROM debt_statuses
    QUALIFY src_pos = min(src_pos) OVER (PARTITION BY codsituacaocda)
),
person_row AS (
    SELECT *, false AS is_company FROM individuals UNION ALL BY NAME SELECT *, true AS is_company FROM companies
),
person AS (
    SELECT * FROM person_row QUALIFY row_number() OVER (PARTITION BY idpessoa ORDER BY is_company, src_pos) = 1
),
first_row AS (
    SELECT * FROM certificate_row WHERE numcda IS NOT NULL QUALIFY src_pos = min(src_pos) OVER (PARTITION BY numcda)
),
-- Each certificate once, with its score and names. The category is null when the nature is unknown.
certificate AS (
    SELECT first_row.*, score, name, category, status_name
    FROM first_row
    LEFT JOIN (SELECT numcda, CASE WHEN probrecuperacao BETWEEN 0 AND 1 THEN probrecuperacao END AS score
               FROM recovery_scores
               QUALIFY src_pos = min(src_pos) OVER (PARTITION BY numcda)) USING (numcda)
    LEFT JOIN nature ON idnaturezadivida IS NOT DISTINCT FROM nature_id
    LEFT JOIN status ON codsituacaocda IS NOT DISTINCT FROM status_code
),
liability AS (
    SELECT *
    FROM certificate JOIN (SELECT DISTINCT numcda, idpessoa FROM debtor_links WHERE idpessoa IS NOT NULL) USING (numcda)
),
usable_update AS (SELECT * FROM update_row WHERE numcda IS NOT NULL AND status_time IS NOT NULL),
certificate_version AS (
    SELECT *, row_number() OVER (PARTITION BY numcda ORDER BY status_time NULLS FIRST, is_update, src_pos) AS version_no
    FROM (SELECT * FROM first_row UNION ALL SELECT * FROM usable_update)
),
status_move AS (
    SELECT numcda, codsituacaocda AS to_code,
           lag(codsituacaocda) OVER (PARTITION BY numcda ORDER BY version_no) AS from_code
    FROM certificate_version
    WHERE codsituacaocda IS NOT NULL
    QUALIFY from_code <> to_code
)
