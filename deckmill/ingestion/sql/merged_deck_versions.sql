-- The surviving version of each deck; id is a line_id if it is incoming, else a row_id.
WITH versions AS (
    SELECT tournament, player, decklist_link, load_id, row_id AS id, false AS incoming
    FROM participant_deck
    UNION ALL
    SELECT doc ->> 'tournament', doc ->> 'player', doc ->> 'decklist_link', load_id, line_id, true
    FROM checked_lines WHERE reason IS NULL AND target_table = 'participant_deck'
)
SELECT *, CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER same_key THEN 'inserted'
               ELSE 'replaced' END AS origin
FROM versions
WINDOW same_key AS (PARTITION BY tournament, player)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, load_id DESC, id DESC) = 1
