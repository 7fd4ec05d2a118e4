SELECT t.tournament_id, t.tournament_url, t.tournament_date, s.set_name, s.release_date
FROM dim_tournaments t
LEFT JOIN (SELECT release_date, min(set_name) AS set_name FROM card_sets GROUP BY ALL) s
       ON s.release_date <= t.tournament_date
QUALIFY s.release_date IS NOT DISTINCT FROM max(s.release_date) OVER (PARTITION BY t.tournament_url)
