-- Each count is named "<column> <check>".
WITH counted AS (
    (UNPIVOT (SELECT 'mart_archetype_stats' AS model_name, count(*) AS rows_checked,
        count(*) - count(archetype) AS "archetype not_null"
    FROM mart_archetype_stats) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_archetype_matchups' AS model_name, count(*) AS rows_checked,
        count(*) - count(p1_archetype) AS "p1_archetype not_null",
        count(*) - count(p2_archetype) AS "p2_archetype not_null"
    FROM mart_archetype_matchups) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_cards_used' AS model_name, count(*) AS rows_checked,
        count(*) - count(card_name) AS "card_name not_null"
    FROM mart_cards_used) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_deck_analysis' AS model_name, count(*) AS rows_checked,
        count(*) - count(player_name) AS "player_name not_null"
    FROM mart_deck_analysis) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_monthly_meta_shifts' AS model_name, count(*) AS rows_checked,
        count(*) - count(tournament_month) AS "tournament_month not_null",
        count(*) - count(archetype) AS "archetype not_null",
        (SELECT count(*) FROM (
            SELECT tournament_month, archetype FROM mart_monthly_meta_shifts
            GROUP BY ALL HAVING count(*) > 1)
        ) AS "tournament_month,archetype unique_combination"
    FROM mart_monthly_meta_shifts) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_archetype_card_staples' AS model_name, count(*) AS rows_checked,
        count(*) - count(archetype) AS "archetype not_null",
        count(*) - count(card_name) AS "card_name not_null",
        (SELECT count(*) FROM (
            SELECT archetype, card_name, card_kind, card_code FROM mart_archetype_card_staples
            GROUP BY ALL HAVING count(*) > 1)
        ) AS "archetype,card_name,card_kind,card_code unique_combination"
    FROM mart_archetype_card_staples) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_matchup_suggestions' AS model_name, count(*) AS rows_checked,
        count(*) - count(set_name) AS "set_name not_null",
        count(*) - count(archetype) AS "archetype not_null",
        count(*) - count(opponent_archetype) AS "opponent_archetype not_null",
        count(*) - count(suggested_card) AS "suggested_card not_null"
    FROM mart_matchup_suggestions) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_tournament_analysis' AS model_name, count(*) AS rows_checked,
        (SELECT count(tournament_id) FROM (
            SELECT tournament_id FROM mart_tournament_analysis GROUP BY ALL HAVING count(*) > 1)
        ) AS "tournament_id unique",
        count(*) - count(tournament_id) AS "tournament_id not_null"
    FROM mart_tournament_analysis) ON COLUMNS(' '))
    UNION ALL
    (UNPIVOT (SELECT 'mart_player_lifetime_stats' AS model_name, count(*) AS rows_checked,
        (SELECT count(player_name) FROM (
            SELECT player_name FROM mart_player_lifetime_stats GROUP BY ALL HAVING count(*) > 1)
        ) AS "player_name unique",
        count(*) - count(player_name) AS "player_name not_null"
    FROM mart_player_lifetime_stats) ON COLUMNS(' '))
)
SELECT model_name, split_part(name, ' ', 1) AS column_name, split_part(name, ' ', 2) AS check_name,
       rows_checked, value AS violations,
       if(value = 0, 'pass', 'fail') AS status
FROM counted
