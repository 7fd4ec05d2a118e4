WITH versions AS (
    SELECT tournament, round, p1, p2, result, load_id, row_id AS id, false AS incoming
    FROM participant_matches
    UNION ALL
    SELECT doc ->> 'tournament', doc ->> 'Round', doc ->> 'P1', doc ->> 'P2', doc ->> 'Result',
           load_id, line_id, true
    FROM checked_lines WHERE reason IS NULL AND target_table = 'participant_matches'
)
SELECT * EXCLUDE (id, incoming),
       CASE WHEN NOT incoming THEN 'kept' WHEN bool_and(incoming) OVER same_key THEN 'inserted'
            ELSE 'replaced' END AS origin
FROM versions
WINDOW same_key AS (PARTITION BY tournament, round, p1)
QUALIFY row_number() OVER (same_key ORDER BY incoming DESC, load_id DESC, id DESC) = 1
