WITH ranked AS (
    SELECT tournament_link AS tournament, name AS player,
           (try_cast(place AS INT) BETWEEN 1 AND 8)::INT AS in_cut
    FROM current_standings
    WHERE regexp_full_match(place, '\d{1,9}')
), odds AS (
    SELECT *, avg(in_cut) OVER (PARTITION BY tournament) AS chance
    FROM ranked
    QUALIFY count(*) OVER (PARTITION BY tournament) > 8
)
SELECT set_name, archetype, count(*) AS decks, sum(in_cut)::BIGINT AS top_finishes,
       sum(chance) AS expected_finishes, top_finishes / nullif(expected_finishes, 0) AS conversion
FROM described_decks JOIN odds USING (tournament, player)
WHERE archetype IS NOT NULL
GROUP BY set_name, archetype
