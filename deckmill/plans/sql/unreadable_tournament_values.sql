SELECT d.tournament_url, 'data_date' AS column_name, t.data_date AS raw_value
FROM current_tournaments t
JOIN dim_tournaments d ON d.tournament_url IS NOT DISTINCT FROM t.tournament_page
WHERE t.data_date IS NOT NULL AND d.tournament_date IS NULL
UNION ALL
SELECT d.tournament_url, 'data_players', t.data_players
FROM current_tournaments t
JOIN dim_tournaments d ON d.tournament_url IS NOT DISTINCT FROM t.tournament_page
WHERE t.data_players IS NOT NULL AND d.player_count IS NULL
