-- Every current deck with its sorted distinct card names, possibly none.
SELECT d.*, coalesce(cards, []) AS cards
FROM described_decks d
LEFT JOIN (SELECT deck_id, list(card_name ORDER BY card_name) AS cards FROM deck_names GROUP BY ALL)
USING (deck_id)
