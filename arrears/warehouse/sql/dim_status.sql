SELECT id_situacao_sk, status_code AS cod_situacao_nk, status_name AS nome_situacao FROM status_dimension
