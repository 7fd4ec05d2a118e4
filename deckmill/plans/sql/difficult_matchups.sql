SELECT set_name, archetype, opponent_archetype, count(*) AS total_matches,
       count(*) FILTER (result = 'WIN') AS wins, wins / total_matches AS win_rate
FROM described_sides
WHERE archetype IS NOT NULL AND opponent_archetype IS NOT NULL
GROUP BY set_name, archetype, opponent_archetype
HAVING total_matches >= 10 AND 2 * wins < total_matches
