WITH counted AS (
    SELECT archetype, card_name, card_code, card_kind,
           count(DISTINCT deck_id) AS decks_with_card, sum(quantity)::BIGINT AS copies
    FROM current_lines JOIN described_decks USING (deck_id)
    GROUP BY ALL
), sizes AS (
    SELECT archetype, count(*) AS total_archetype_decks FROM described_decks GROUP BY ALL
)
SELECT archetype, card_name, card_code, card_kind, decks_with_card, total_archetype_decks,
       (20000 * decks_with_card + total_archetype_decks) // (2 * total_archetype_decks) / 100
           AS inclusion_rate,
       sign(copies) * ((200 * abs(copies) + decks_with_card) // (2 * decks_with_card)) / 100
           AS mean_quantity
FROM counted JOIN sizes USING (archetype)
