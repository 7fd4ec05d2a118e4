SELECT tournament_id, round, result, count(*) AS match_count FROM fct_matches GROUP BY ALL
