SELECT DISTINCT deck_id, card_name FROM current_lines
