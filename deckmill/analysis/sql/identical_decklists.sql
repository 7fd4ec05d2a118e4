WITH lists AS (
    SELECT deck_id, list((card_name, copies) ORDER BY card_name) AS content
    FROM (SELECT deck_id, card_name, sum(quantity) AS copies FROM current_lines GROUP BY ALL)
    GROUP BY deck_id
)
SELECT min(md5(d.player || '-' || d.tournament)) AS list_id, count(DISTINCT deck_id) AS decks,
       count(DISTINCT d.player) AS players, count(s.result) AS total_matches,
       count(*) FILTER (s.result = 'WIN') AS wins,
       (20000 * wins + total_matches) // nullif(2 * total_matches, 0) / 100 AS win_rate
FROM lists
JOIN current_decks d ON d.row_id = deck_id
LEFT JOIN current_sides s ON s.tournament = d.tournament AND s.p1 = d.player
GROUP BY content
HAVING decks > 1
