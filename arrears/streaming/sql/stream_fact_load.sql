SELECT src_pos, num_cda_nk, id_devedor_sk, id_natureza_sk, id_situacao_sk, id_tempo_cadastro_sk,
       ano_inscricao, valor_saldo, prob_recuperacao, cod_fase_cobranca, flag_saldo_negativo
FROM fact
WHERE numcda IS NOT NULL AND anoinscricao IS NOT NULL AND NOT overflows
