SELECT * FROM tournaments
QUALIFY row_number() OVER (PARTITION BY tournament_page ORDER BY load_id DESC, row_id DESC) = 1
