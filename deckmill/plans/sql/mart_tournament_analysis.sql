SELECT t.*, s.set_name,
       (SELECT count(*) FROM current_sides WHERE tournament = t.tournament_url) AS total_matches
FROM dim_tournaments t
JOIN tournament_sets s ON s.tournament_url IS NOT DISTINCT FROM t.tournament_url
