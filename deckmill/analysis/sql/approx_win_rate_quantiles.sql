WITH rates AS (
    SELECT set_name, archetype, avg((result = 'WIN')::INT) AS rate
    FROM described_sides
    WHERE archetype IS NOT NULL
    GROUP BY set_name, archetype, deck_id
), sorted AS (
    SELECT set_name, archetype, count(*) AS decks, list(rate ORDER BY rate) AS rates
    FROM rates GROUP BY ALL
)
SELECT set_name, archetype, decks, rates[(25 * decks + 99) // 100] AS p25,
       rates[(50 * decks + 99) // 100] AS p50, rates[(90 * decks + 99) // 100] AS p90
FROM sorted
