SELECT id_divida_ativa, num_cda_nk, ano_inscricao, valor_saldo, prob_recuperacao, nome, documento, tipo_pessoa,
       name AS nome_natureza, status_name AS nome_situacao, registration_day AS data_cadastro, category
FROM fact
