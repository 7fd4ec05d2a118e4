SELECT md5(tournament || '-' || p1 || '-' || round) AS match_id, md5(tournament) AS tournament_id,
       md5(p1 || '-' || tournament) AS participant_id, md5(p2 || '-' || tournament) AS opponent_id,
       tournament AS tournament_url, round, p1 AS player_name, p2 AS opponent_name, result
FROM current_sides
