-- The card lines of current decks.
SELECT d.row_id AS deck_id, d.tournament, d.player, l.name AS card_name, l.kind AS card_kind,
       if(l.kind = 'creature', l.code, NULL) AS card_code, l.quantity
FROM current_decks d JOIN participant_deck_cards l ON l.parent_id = d.row_id
