SELECT 'fct_matches' AS model_name, 'participant_id' AS column_name, participant_id AS missing_id,
       min(tournament_url) AS tournament_url, arg_min(player_name, tournament_url) AS player_name,
       count(*) AS orphan_rows
FROM fct_matches ANTI JOIN dim_participants USING (participant_id)
GROUP BY participant_id
UNION ALL
SELECT 'fct_matches', 'tournament_id', tournament_id, tournament_url, NULL, count(*)
FROM fct_matches ANTI JOIN dim_tournaments USING (tournament_id)
GROUP BY tournament_id, tournament_url
UNION ALL
SELECT 'dim_participants', 'tournament_id', tournament_id, tournament_url, NULL, count(*)
FROM dim_participants ANTI JOIN dim_tournaments USING (tournament_id)
GROUP BY tournament_id, tournament_url
