SELECT d.participant_id, c.card_name
FROM described_decks d
JOIN deck_names n ON n.deck_id = d.deck_id AND n.card_name = 'Pimblet'
JOIN stg_deck_cards c ON c.source_participant_id = d.deck_id
WHERE ends_with(lower(d.archetype), 'vorlith')
