WITH versions AS (
    SELECT tournament_page, data_date, data_time, data_name, data_organizer, data_format,
           data_players, data_winner, load_id, row_id AS id, false AS incoming
    FROM tournaments
    UNION ALL
    SELECT doc ->> 'tournament_page', doc ->> 'data_date', doc ->> 'data_time', doc ->> 'data_name',
           doc ->> 'data_organizer', doc ->> 'data_format', doc ->> 'data_players',
           doc ->> 'data_winner', load_id, line_id, true
    FROM checked_lines WHERE reason IS NULL AND target_table = 'tournaments'
)
SELECT * EXCLUDE (id, incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER same_key THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM versions
WINDOW same_key AS (PARTITION BY tournament_page)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, load_id DESC, id DESC) = 1
