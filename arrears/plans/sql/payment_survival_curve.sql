WITH ended AS (
    SELECT idnaturezadivida, status_name, (duration // 30)::INT AS period_no,
           count(*) OVER (PARTITION BY idnaturezadivida ORDER BY period_no DESC) AS at_risk
    FROM (SELECT *, if(status_name IN ('Paga', 'Cancelada'), status_day, DATE '2024-12-31') - registration_day
                        AS duration
          FROM certificate)
    WHERE duration >= 0
)
SELECT idnaturezadivida, period_no, at_risk, count(*) AS paid_count,
       product(1 - count(*) / at_risk) OVER (PARTITION BY idnaturezadivida ORDER BY period_no) AS unpaid_share
FROM ended
WHERE status_name = 'Paga'
GROUP BY idnaturezadivida, period_no, at_risk
