WITH RECURSIVE party AS MATERIALIZED (SELECT numcda, idpessoa FROM liability),
reached(idpessoa, hops, origin_id) USING KEY (idpessoa) AS (
    (SELECT idpessoa, 0, idpessoa FROM party GROUP BY idpessoa ORDER BY count(*) DESC, idpessoa LIMIT 10)
    UNION ALL
    SELECT idpessoa, min(hops) + 1, min(origin_id)
    FROM (SELECT DISTINCT numcda, hops, origin_id FROM reached JOIN party USING (idpessoa))
    JOIN party USING (numcda)
    ANTI JOIN recurring.reached known USING (idpessoa)
    GROUP BY idpessoa
)
SELECT * FROM reached
