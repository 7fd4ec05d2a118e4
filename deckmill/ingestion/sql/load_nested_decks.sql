WITH elements AS (
    SELECT line_id, load_id, doc, unnest(json_extract(doc, '$.decklist[*]')) AS card,
           generate_subscripts(json_extract(doc, '$.decklist[*]'), 1) AS position
    FROM checked_lines
    WHERE reason IS NULL AND target_table = 'participant_deck'
)
SELECT line_id, (position - 1)::INT AS list_idx, load_id, doc ->> 'tournament' AS tournament,
       doc ->> 'player' AS player, card ->> 'name' AS name, card ->> 'code' AS code,
       (card ->> 'quantity')::INT AS quantity, card ->> 'kind' AS kind
FROM elements
