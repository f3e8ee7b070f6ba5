SELECT if(score IS NULL, -1, len([edge FOR edge IN range(1, 10) IF score >= edge / 10]))::INT AS score_band,
       count(*) AS certificate_count, count(*) FILTER (status_name = 'Paga') AS paid_count,
       paid_count / certificate_count AS paid_share, avg(score) AS mean_score
FROM certificate
GROUP BY score_band
