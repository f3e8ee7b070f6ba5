SELECT numcda, anoinscricao, idnaturezadivida, codsituacaocda, datsituacao, datcadastramento, codfasecobranca, valsaldo,
       CASE WHEN bool_and(is_update) OVER (PARTITION BY numcda) THEN 'inserted'
            WHEN is_update THEN 'updated' ELSE 'kept' END AS outcome
FROM certificate_version
QUALIFY version_no = max(version_no) OVER (PARTITION BY numcda)
