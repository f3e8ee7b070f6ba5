WITH written AS (
    -- A balance as text: its shortest digits, with an exponent below 0.001 and from ten million.
    SELECT *, trim(replace(regexp_extract(valsaldo::VARCHAR, '[\d.]+'), '.', ''), '0') AS digits,
           CASE WHEN isnan(valsaldo) THEN 'NaN'
                WHEN isinf(valsaldo) THEN replace(valsaldo::VARCHAR, 'inf', 'Infinity')
                WHEN valsaldo = 0 OR abs(valsaldo) >= 1e-3 AND abs(valsaldo) < 1e7 THEN valsaldo::VARCHAR
                ELSE if(valsaldo < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || split_part(printf('%.17e', valsaldo), 'e', 2)::INT END AS amount
    FROM certificate_version
), cell AS (
    SELECT numcda, version_no, is_update, src_pos, status_time,
           unnest(['anoinscricao', 'idnaturezadivida', 'codsituacaocda', 'datsituacao', 'datcadastramento',
                   'codfasecobranca', 'valsaldo']) AS column_name,
           unnest([anoinscricao::VARCHAR, idnaturezadivida::VARCHAR, codsituacaocda::VARCHAR, datsituacao,
                   datcadastramento, codfasecobranca::VARCHAR, amount]) AS new_value
    FROM written
)
SELECT numcda, src_pos, status_time AS changed_at, column_name, lag(new_value) OVER in_order AS old_value, new_value
FROM cell
WINDOW in_order AS (PARTITION BY numcda, column_name ORDER BY version_no)
QUALIFY is_update AND version_no > 1 AND old_value IS DISTINCT FROM new_value
