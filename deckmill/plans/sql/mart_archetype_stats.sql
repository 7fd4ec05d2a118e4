SELECT set_name, archetype, sub_archetype, count(*) AS total_matches,
       count(*) FILTER (result = 'WIN') AS wins,
       count(*) FILTER (result = 'LOSS') AS losses,
       count(*) FILTER (result = 'TIE') AS ties,
       (20000 * wins + total_matches) // (2 * total_matches) / 100 AS win_rate
FROM described_sides
WHERE archetype IS NOT NULL
GROUP BY set_name, archetype, sub_archetype
