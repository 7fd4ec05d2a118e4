-- Each count is named "<column> <check>".
WITH counted AS (
    (UNPIVOT (SELECT 'dim_cards' AS model_name, count(*) AS rows_checked,
        (SELECT count(card_id) FROM (
            SELECT card_id FROM dim_cards GROUP BY ALL HAVING count(*) > 1)
        ) AS "card_id unique",
        count(*) - count(card_id) AS "card_id not_null",
        count(*) - count(card_name) AS "card_name not_null",
        count(*) FILTER (card_kind NOT IN ('creature', 'trainer', 'energy'))
            AS "card_kind accepted_values"
    FROM dim_cards) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'dim_participants' AS model_name, count(*) AS rows_checked,
        (SELECT count(participant_id) FROM (
            SELECT participant_id FROM dim_participants GROUP BY ALL HAVING count(*) > 1)
        ) AS "participant_id unique",
        count(*) - count(participant_id) AS "participant_id not_null",
        count(*) - count(player_name) AS "player_name not_null",
        count(tournament_id) FILTER (tournament_id NOT IN (SELECT tournament_id FROM dim_tournaments))
            AS "tournament_id relationships"
    FROM dim_participants) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'dim_tournaments' AS model_name, count(*) AS rows_checked,
        (SELECT count(tournament_id) FROM (
            SELECT tournament_id FROM dim_tournaments GROUP BY ALL HAVING count(*) > 1)
        ) AS "tournament_id unique",
        count(*) - count(tournament_id) AS "tournament_id not_null"
    FROM dim_tournaments) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'dim_deck_archetypes' AS model_name, count(*) AS rows_checked,
        (SELECT count(participant_id) FROM (
            SELECT participant_id FROM dim_deck_archetypes GROUP BY ALL HAVING count(*) > 1)
        ) AS "participant_id unique",
        count(*) - count(participant_id) AS "participant_id not_null",
        count(*) - count(archetype) AS "archetype not_null",
        count(*) - count(sub_archetype) AS "sub_archetype not_null",
        count(participant_id) FILTER (participant_id NOT IN (SELECT participant_id FROM dim_participants))
            AS "participant_id relationships"
    FROM dim_deck_archetypes) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'fct_matches' AS model_name, count(*) AS rows_checked,
        (SELECT count(match_id) FROM (
            SELECT match_id FROM fct_matches GROUP BY ALL HAVING count(*) > 1)
        ) AS "match_id unique",
        count(*) - count(match_id) AS "match_id not_null",
        count(*) - count(participant_id) AS "participant_id not_null",
        count(*) FILTER (result NOT IN ('WIN', 'LOSS', 'TIE'))
            AS "result accepted_values",
        count(participant_id) FILTER (participant_id NOT IN (SELECT participant_id FROM dim_participants))
            AS "participant_id relationships",
        count(tournament_id) FILTER (tournament_id NOT IN (SELECT tournament_id FROM dim_tournaments))
            AS "tournament_id relationships"
    FROM fct_matches) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'dim_card_sets' AS model_name, count(*) AS rows_checked,
        (SELECT count(set_abbreviation) FROM (
            SELECT set_abbreviation FROM dim_card_sets GROUP BY ALL HAVING count(*) > 1)
        ) AS "set_abbreviation unique",
        count(*) - count(set_abbreviation) AS "set_abbreviation not_null",
        count(*) - count(set_name) AS "set_name not_null",
        count(*) - count(release_date) AS "release_date not_null",
        count(*) - count(online_start_date) AS "online_start_date not_null"
    FROM dim_card_sets) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'fct_deck_composition' AS model_name, count(*) AS rows_checked,
        count(*) - count(participant_id) AS "participant_id not_null",
        count(*) - count(card_name) AS "card_name not_null",
        count(*) - count(quantity) AS "quantity not_null",
        count(participant_id) FILTER (participant_id NOT IN (SELECT participant_id FROM dim_participants))
            AS "participant_id relationships"
    FROM fct_deck_composition) ON COLUMNS(' '))
)
SELECT model_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       value AS violations,
       CASE WHEN value = 0 THEN 'pass' WHEN name = 'tournament_id relationships' THEN 'warn'
            ELSE 'fail' END AS status
FROM counted
