WITH RECURSIVE party AS MATERIALIZED (SELECT numcda, idpessoa, balance FROM liability),
label(idpessoa, group_id) USING KEY (idpessoa) AS (
    SELECT DISTINCT idpessoa, idpessoa FROM party
    UNION ALL
    SELECT party.idpessoa, min(offered)
    FROM (SELECT numcda, min(group_id) AS offered FROM label JOIN party USING (idpessoa) GROUP BY numcda)
    JOIN party USING (numcda)
    JOIN recurring.label known ON known.idpessoa = party.idpessoa AND known.group_id > offered
    GROUP BY party.idpessoa
)
SELECT idpessoa, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, group_balance
FROM label
JOIN (SELECT group_id, sum(balance)::DECIMAL(28, 2) AS group_balance
      FROM (SELECT DISTINCT group_id, numcda, balance FROM party JOIN label USING (idpessoa))
      GROUP BY group_id) USING (group_id)
