WITH decks AS (
    SELECT *, count(*) OVER (PARTITION BY set_name, archetype) AS peers
    FROM described_decks WHERE archetype IS NOT NULL
), copies AS (
    SELECT deck_id, card_name, unnest(range(sum(quantity)::BIGINT)) AS copy_no
    FROM current_lines GROUP BY deck_id, card_name
), slots AS (
    SELECT set_name, archetype, peers, card_name, copy_no, count(*) AS players
    FROM decks JOIN copies USING (deck_id)
    GROUP BY set_name, archetype, peers, card_name, copy_no
    QUALIFY row_number() OVER (
        PARTITION BY set_name, archetype ORDER BY count(*) DESC, copy_no, card_name) <= 60
)
SELECT set_name, archetype, card_name, count(*) AS quantity,
       (20000 * min(players) + peers) // (2 * peers) / 100 AS agreement
FROM slots
GROUP BY set_name, archetype, card_name, peers
