WITH line AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY src_pos) - 1 AS record_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM certificate_csv
    WHERE raw_line <> ''
),
bound AS (
    SELECT file_name, line.record_no, len(line.fields) > len(header.fields) AS overlong,
           [line.fields[list_position([lower(title) FOR title IN header.fields], wanted)]
            FOR wanted IN ['numcda', 'anoinscricao', 'idnaturezadivida', 'codsituacaocda', 'datsituacao',
                           'datcadastramento', 'codfasecobranca', 'valsaldo']] AS texts
    FROM line JOIN line header USING (file_name)
    WHERE header.record_no = 0 AND line.record_no > 0
),
present AS (
    SELECT *, [CASE WHEN x NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#NA', '#N/A N/A', '<NA>', 'NULL', 'null', 'None',
                                   'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
                    THEN x END FOR x IN texts] AS t
    FROM bound
),
typed AS (
    SELECT file_name, record_no, overlong, list_count(t) AS given,
           [CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN TRY_CAST(x AS BIGINT) END FOR x IN t] AS whole,
           whole[1] AS numcda, TRY_CAST(whole[2] AS INT) AS anoinscricao, whole[3] AS idnaturezadivida,
           whole[4] AS codsituacaocda, t[5] AS datsituacao, t[6] AS datcadastramento,
           TRY_CAST(whole[7] AS INT) AS codfasecobranca,
           CASE WHEN regexp_full_match(t[8], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(TRY_CAST(t[8] AS DOUBLE)) THEN TRY_CAST(t[8] AS DOUBLE) END AS valsaldo
    FROM present
),
screened AS (
    SELECT * EXCLUDE (overlong, given, whole),
           overlong OR given > list_count([numcda, anoinscricao, idnaturezadivida, codsituacaocda, codfasecobranca,
                                           valsaldo]) + list_count([datsituacao, datcadastramento]) AS rejected
    FROM typed
)
SELECT file_name, record_no, rejected FROM screened WHERE rejected
UNION ALL BY NAME
SELECT * FROM screened WHERE NOT rejected
