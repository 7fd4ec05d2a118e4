WITH played AS (
    SELECT deck_id, count(*) AS total_matches,
           count(*) FILTER (result = 'WIN') AS wins,
           count(*) FILTER (result = 'LOSS') AS losses,
           count(*) FILTER (result = 'TIE') AS ties
    FROM described_sides
    GROUP BY deck_id
)
SELECT set_name, player AS player_name, tournament AS tournament_url,
       total_matches, wins, losses, ties, coalesce(wins / total_matches, 0) AS win_rate
FROM described_decks LEFT JOIN played USING (deck_id)
