SELECT name, digit::INT AS digit, count(*) FILTER (leading_digit = digit) AS certificate_count,
       certificate_count / count(*) AS observed_share, log10(1 + 1 / digit) AS expected_share,
       (observed_share - expected_share) / sqrt(expected_share * (1 - expected_share) / count(*)) AS z_score
FROM (SELECT name, regexp_extract(balance::VARCHAR, '[1-9]')::INT AS leading_digit, unnest(range(1, 10)) AS digit
      FROM certificate
      WHERE balance > 0 AND category IS NOT NULL)
GROUP BY name, digit
