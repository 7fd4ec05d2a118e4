SELECT md5(d.player || '-' || d.tournament) AS participant_id,
       card_entry_id, card_name, card_code, quantity, card_kind
FROM stg_deck_cards JOIN current_decks d ON d.row_id = source_participant_id
