SELECT set_name, format, sum(player_count)::BIGINT AS player_count,
       sum(total_matches)::BIGINT AS total_matches
FROM mart_tournament_analysis
GROUP BY set_name, format
