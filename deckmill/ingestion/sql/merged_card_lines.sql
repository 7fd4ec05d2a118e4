SELECT d.tournament, d.player, l.list_idx, l.name, l.code, l.quantity, l.kind, d.incoming
FROM merged_deck_versions d JOIN participant_deck_cards l ON l.parent_id = d.id AND NOT d.incoming
UNION ALL
SELECT d.tournament, d.player, l.list_idx, l.name, l.code, l.quantity, l.kind, d.incoming
FROM merged_deck_versions d JOIN load_nested_decks l ON l.line_id = d.id AND d.incoming
