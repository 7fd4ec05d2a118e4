-- The true counts that the player sketches estimate.
SELECT ['set_archetype', 'set', 'archetype', 'all'][1 + grouping(set_name, archetype)]
           AS group_level,
       set_name, archetype, count(*) AS decks, count(DISTINCT player) AS players
FROM described_decks
WHERE archetype IS NOT NULL
GROUP BY CUBE (set_name, archetype)
HAVING count(*) > 0
