SELECT * FROM tournament_participants
QUALIFY row_number() OVER (
    PARTITION BY tournament_link, name ORDER BY load_id DESC, row_id DESC) = 1
