WITH held AS (
    SELECT archetype, deck_id, card_name,
           count(*) OVER (PARTITION BY archetype, card_name) AS holders,
           count(DISTINCT deck_id) OVER (PARTITION BY archetype) AS archetype_decks
    FROM deck_names JOIN described_decks USING (deck_id)
    WHERE archetype IS NOT NULL
)
SELECT a.archetype, a.card_name AS card_a, b.card_name AS card_b, count(*) AS decks_both,
       a.holders AS decks_a, b.holders AS decks_b, a.archetype_decks,
       count(*) * a.archetype_decks / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.deck_id = b.deck_id AND a.card_name < b.card_name
GROUP BY a.archetype, a.card_name, b.card_name, a.holders, b.holders, a.archetype_decks
HAVING count(*) >= 3
