WITH weighed AS (
    SELECT *, count(archetype) OVER (PARTITION BY player, archetype) AS sides_with_archetype
    FROM described_sides
)
SELECT player AS player_name, count(*) AS total_matches,
       count(*) FILTER (result = 'WIN') AS wins,
       count(*) FILTER (result = 'LOSS') AS losses,
       count(*) FILTER (result = 'TIE') AS ties,
       first(archetype ORDER BY sides_with_archetype DESC, archetype) AS favorite_archetype,
       (20000 * wins + total_matches) // (2 * total_matches) / 100 AS win_rate
FROM weighed
GROUP BY player
