SELECT codfasecobranca,
       (row_number() OVER (PARTITION BY codfasecobranca ORDER BY expected_amount DESC, numcda))::INT AS work_rank,
       numcda, balance, score, expected_amount
FROM (SELECT *, balance::DOUBLE * score AS expected_amount FROM certificate)
WHERE status_name = 'Cobrança' AND balance > 0 AND score IS NOT NULL
QUALIFY work_rank <= 100
