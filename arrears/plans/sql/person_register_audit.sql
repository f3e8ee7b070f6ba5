SELECT coalesce(listing, 'neither') AS listed_in, links IS NOT NULL AS linked, descnome IS NOT NULL AS has_name,
       coalesce(numcpf, numcnpj) IS NOT NULL AS has_document, count(*) AS person_count,
       coalesce(sum(links), 0)::BIGINT AS link_rows
FROM (SELECT idpessoa, CASE WHEN bool_and(is_company) THEN 'companies'
                            WHEN bool_or(is_company) THEN 'both' ELSE 'individuals' END AS listing
      FROM person_row GROUP BY idpessoa)
JOIN person USING (idpessoa)
FULL JOIN (SELECT idpessoa, count(*) AS links FROM debtor_links GROUP BY idpessoa) USING (idpessoa)
WHERE idpessoa IS NOT NULL
GROUP BY ALL
