SELECT name, status_name, count(*) AS certificate_count, avg(duration) AS mean_days,
       list_sort(list(duration))[(count(*) + 1) // 2] AS median_days,
       list_sort(list(duration))[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (status_day - registration_day)::INT AS duration FROM certificate)
WHERE status_name IN ('Paga', 'Cancelada') AND duration >= 0
GROUP BY name, status_name
