SELECT * FROM participant_deck
QUALIFY row_number() OVER (PARTITION BY tournament, player ORDER BY load_id DESC, row_id DESC) = 1
