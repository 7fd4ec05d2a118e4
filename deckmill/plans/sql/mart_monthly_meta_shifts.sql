WITH field AS (
    SELECT tournament_month, count(*) AS total_participants FROM described_decks GROUP BY ALL
)
SELECT d.tournament_month, d.archetype,
       count(DISTINCT d.deck_id) AS archetype_participants, total_participants,
       count(s.result) AS total_matches, count(*) FILTER (s.result = 'WIN') AS wins,
       (20000 * archetype_participants + total_participants) // (2 * total_participants) / 100
           AS meta_share,
       (20000 * wins + total_matches) // nullif(2 * total_matches, 0) / 100 AS win_rate
FROM described_decks d
JOIN field USING (tournament_month)
LEFT JOIN current_sides s ON s.tournament = d.tournament AND s.p1 = d.player
WHERE d.archetype IS NOT NULL
GROUP BY d.tournament_month, d.archetype, total_participants
