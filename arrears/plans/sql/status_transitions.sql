SELECT from_code, to_code, count(*) AS move_count, count(DISTINCT numcda) AS certificate_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_code) AS move_share
FROM status_move
GROUP BY from_code, to_code
