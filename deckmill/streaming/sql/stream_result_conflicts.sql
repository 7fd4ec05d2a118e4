SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, a.tournament, a.round,
       a.p1 AS player_a, b.p1 AS player_b, a.result AS result_a, b.result AS result_b
FROM participant_matches a
JOIN participant_matches b
  ON a.tournament = b.tournament AND a.round = b.round AND a.p1 = b.p2 AND a.p2 = b.p1
WHERE a.p1 < b.p1
  AND b.loaded_at BETWEEN a.loaded_at - INTERVAL 168 HOUR AND a.loaded_at + INTERVAL 168 HOUR
  AND [a.result, b.result] NOT IN (['WIN', 'LOSS'], ['LOSS', 'WIN'], ['TIE', 'TIE'])
