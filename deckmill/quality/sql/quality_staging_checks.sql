-- Each count is named "<column> <check>".
WITH counted AS (
    (UNPIVOT (SELECT 'stg_tournaments' AS model_name, count(*) AS rows_checked,
        (SELECT count(tournament_id) FROM (
            SELECT tournament_id FROM stg_tournaments GROUP BY ALL HAVING count(*) > 1)
        ) AS "tournament_id unique",
        count(*) - count(tournament_id) AS "tournament_id not_null",
        count(*) - count(tournament_url) AS "tournament_url not_null",
        count(*) - count(tournament_date) AS "tournament_date not_null"
    FROM stg_tournaments) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'stg_participants' AS model_name, count(*) AS rows_checked,
        (SELECT count(participant_id) FROM (
            SELECT participant_id FROM stg_participants GROUP BY ALL HAVING count(*) > 1)
        ) AS "participant_id unique",
        count(*) - count(participant_id) AS "participant_id not_null",
        count(*) - count(tournament_id) AS "tournament_id not_null"
    FROM stg_participants) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'stg_deck_cards' AS model_name, count(*) AS rows_checked,
        (SELECT count(card_entry_id) FROM (
            SELECT card_entry_id FROM stg_deck_cards GROUP BY ALL HAVING count(*) > 1)
        ) AS "card_entry_id unique",
        count(*) - count(card_entry_id) AS "card_entry_id not_null",
        count(*) - count(source_participant_id) AS "source_participant_id not_null",
        count(*) - count(card_kind) AS "card_kind not_null",
        count(*) FILTER (card_kind NOT IN ('creature', 'trainer', 'energy'))
            AS "card_kind accepted_values"
    FROM stg_deck_cards) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'stg_matches' AS model_name, count(*) AS rows_checked,
        (SELECT count(match_id) FROM (
            SELECT match_id FROM stg_matches GROUP BY ALL HAVING count(*) > 1)
        ) AS "match_id unique",
        count(*) - count(match_id) AS "match_id not_null",
        count(*) - count(participant_id) AS "participant_id not_null"
    FROM stg_matches) ON COLUMNS(' '))
)
SELECT model_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       value AS violations,
       if(value = 0, 'pass', 'fail') AS status
FROM counted
