WITH run AS (
    SELECT numcda, codsituacaocda, min(version_no) AS first_version,
           first(status_time ORDER BY version_no) AS valid_from, count(*) AS version_count
    FROM (SELECT *, version_no - row_number() OVER (PARTITION BY numcda, codsituacaocda ORDER BY version_no) AS island
          FROM certificate_version)
    GROUP BY numcda, codsituacaocda, island
)
SELECT numcda, (row_number() OVER in_order)::INT AS period_no, codsituacaocda, valid_from,
       lead(valid_from) OVER in_order AS valid_to, lead(first_version) OVER in_order IS NULL AS is_current,
       version_count
FROM run
WINDOW in_order AS (PARTITION BY numcda ORDER BY first_version)
