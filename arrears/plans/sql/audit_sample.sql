SELECT numcda, balance, running::DECIMAL(28, 2) AS running_balance, count(*)::INT AS hits
FROM (SELECT numcda, balance, sum(balance) OVER (ORDER BY numcda) AS running FROM certificate WHERE balance > 0)
JOIN (SELECT (2 * unnest(range(1, 501)) - 1) * sum(balance) AS scaled_point FROM certificate WHERE balance > 0)
  ON scaled_point > (running - balance) * 1000 AND scaled_point <= running * 1000
GROUP BY ALL
