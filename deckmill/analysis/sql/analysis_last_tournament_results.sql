SELECT archetype, tournament AS tournament_url, tournament_date, player AS player_name, round,
       opponent AS opponent_name, result
FROM described_sides
WHERE archetype IS NOT NULL AND tournament_date IS NOT NULL
QUALIFY rank() OVER (PARTITION BY archetype ORDER BY tournament_date DESC, tournament) = 1
