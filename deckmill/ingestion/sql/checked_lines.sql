-- Each delivered line once, with its JSON object and the first reason to reject it, if any.
WITH objects AS (
    SELECT DISTINCT line_id, load_id, target_table, line,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM load_lines
)
SELECT *, CASE
    WHEN target_table NOT IN ('tournaments', 'tournament_participants', 'participant_deck',
                              'participant_matches') THEN 'unknown_target'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN list_bool_or([(doc ->> field) IS NULL FOR field IN CASE target_table
        WHEN 'tournaments' THEN ['tournament_page']
        WHEN 'tournament_participants' THEN ['tournament_link', 'place', 'name', 'record']
        WHEN 'participant_deck' THEN ['tournament', 'player', 'decklist']
        ELSE ['tournament', 'Round', 'P1', 'P2', 'Result'] END]) THEN 'missing_field'
    WHEN target_table = 'participant_deck' AND (
        json_type(doc, '$.decklist') <> 'ARRAY'
        OR list_bool_or([
            (card ->> 'name') IS NULL OR (card ->> 'kind') IS NULL
            OR json_type(card, '$.quantity') NOT IN ('BIGINT', 'UBIGINT')
            OR try_cast(card ->> 'quantity' AS INT) IS NULL
            FOR card IN json_extract(doc, '$.decklist[*]')])) THEN 'bad_card'
    END AS reason
FROM objects
