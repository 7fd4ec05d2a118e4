WITH versions AS (
    SELECT tournament_link, name, place, record, deck, points, decklist_link, matches,
           load_id, row_id AS id, false AS incoming
    FROM tournament_participants
    UNION ALL
    SELECT doc ->> 'tournament_link', doc ->> 'name', doc ->> 'place', doc ->> 'record',
           doc ->> 'deck', doc ->> 'points', doc ->> 'decklist_link', doc ->> 'matches',
           load_id, line_id, true
    FROM checked_lines WHERE reason IS NULL AND target_table = 'tournament_participants'
)
SELECT * EXCLUDE (id, incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER same_key THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM versions
WINDOW same_key AS (PARTITION BY tournament_link, name)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, load_id DESC, id DESC) = 1
