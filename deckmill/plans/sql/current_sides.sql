SELECT * FROM participant_matches
QUALIFY row_number() OVER (
    PARTITION BY tournament, round, p1 ORDER BY load_id DESC, row_id DESC) = 1
