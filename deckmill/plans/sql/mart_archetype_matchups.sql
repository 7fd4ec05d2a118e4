SELECT set_name, archetype AS p1_archetype, sub_archetype AS p1_sub_archetype,
       coalesce(opponent_archetype, 'Unknown') AS p2_archetype,
       coalesce(opponent_sub_archetype, 'Unknown') AS p2_sub_archetype,
       count(*) AS total_matches,
       count(*) FILTER (result = 'WIN') AS wins,
       count(*) FILTER (result = 'LOSS') AS losses,
       count(*) FILTER (result = 'TIE') AS ties,
       (20000 * (wins + ties) + total_matches) // (2 * total_matches) / 100 AS win_ties_rate,
       (20000 * wins + total_matches) // (2 * total_matches) / 100 AS win_no_ties_rate
FROM described_sides
WHERE archetype IS NOT NULL
GROUP BY set_name, p1_archetype, p1_sub_archetype, p2_archetype, p2_sub_archetype
