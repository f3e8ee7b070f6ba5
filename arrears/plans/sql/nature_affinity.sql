WITH owes AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS owing
    FROM (SELECT DISTINCT idpessoa, name FROM liability WHERE name IS NOT NULL)
)
SELECT a.name AS name_a, b.name AS name_b, count(*) AS debtor_count, count(*) / a.owing AS confidence,
       count(*) / a.owing / (b.owing / (SELECT count(DISTINCT idpessoa) FROM owes)) AS lift
FROM owes a JOIN owes b USING (idpessoa)
WHERE a.name <> b.name
GROUP BY a.name, b.name, a.owing, b.owing
