-- The monthly mart built afresh from the merged tables.
WITH dated AS (
    SELECT tournament_page AS tournament,
           date_trunc('month', try_cast(data_date[:10] AS DATE))::DATE AS tournament_month
    FROM merge_tournaments
    WHERE regexp_matches(data_date, '^\d{4}-\d\d-\d\d(T|$)') AND data_date NOT LIKE '0000%'
), held AS (
    SELECT tournament, player, list(name) AS names FROM merged_card_lines GROUP BY ALL
), named AS (
    SELECT tournament, player, first(archetype ORDER BY card_name_2 IS NULL, meta_rank) AS archetype
    FROM held JOIN archetype_rules
      ON list_contains(names, card_name_1)
     AND list_contains(names, coalesce(card_name_2, card_name_1))
    GROUP BY ALL
), decks AS (
    SELECT *, count(*) OVER (PARTITION BY tournament_month) AS total_participants
    FROM merged_deck_versions
    JOIN dated USING (tournament)
    LEFT JOIN named USING (tournament, player)
)
SELECT tournament_month, archetype,
       count(DISTINCT (d.tournament, d.player)) AS archetype_participants, total_participants,
       count(m.result) AS total_matches, count(*) FILTER (m.result = 'WIN') AS wins,
       (20000 * archetype_participants + total_participants) // (2 * total_participants) / 100
           AS meta_share,
       (20000 * wins + total_matches) // nullif(2 * total_matches, 0) / 100 AS win_rate
FROM decks d LEFT JOIN merge_matches m ON m.tournament = d.tournament AND m.p1 = d.player
WHERE tournament_month IS NOT NULL AND archetype IS NOT NULL
GROUP BY tournament_month, archetype, total_participants
