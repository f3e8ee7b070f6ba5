WITH RECURSIVE same AS (
    SELECT idpessoa AS a, min(idpessoa) OVER (PARTITION BY numcpf, numcnpj) AS b
    FROM person_row
    WHERE idpessoa IS NOT NULL AND coalesce(numcpf, numcnpj) > 0
),
label(idpessoa, master_id) USING KEY (idpessoa) AS (
    SELECT DISTINCT idpessoa, idpessoa FROM person_row WHERE idpessoa IS NOT NULL
    UNION ALL
    SELECT b, min(label.master_id)
    FROM label
    JOIN (SELECT a, b FROM same UNION ALL SELECT b, a FROM same) ON a = label.idpessoa
    JOIN recurring.label known ON known.idpessoa = b AND known.master_id > label.master_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY master_id) AS id_count FROM label
