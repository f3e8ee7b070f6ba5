SELECT id_natureza_sk, nature_id AS id_natureza_nk, name AS nome_natureza FROM nature_dimension
