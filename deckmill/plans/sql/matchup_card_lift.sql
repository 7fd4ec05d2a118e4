WITH copies AS (
    SELECT deck_id, card_name, sum(quantity) AS quantity FROM current_lines GROUP BY ALL
), counted AS (
    SELECT set_name, archetype, opponent_archetype, card_name, count(*) AS sample_size,
           count(*) FILTER (result = 'WIN') AS won,
           (sum(quantity) FILTER (result = 'WIN'))::BIGINT AS won_copies,
           any_value(m.total_matches) - sample_size AS others,
           any_value(m.wins) - won AS others_won
    FROM described_sides
    JOIN difficult_matchups m USING (set_name, archetype, opponent_archetype)
    JOIN copies USING (deck_id)
    GROUP BY set_name, archetype, opponent_archetype, card_name
    HAVING count(*) >= 3
), hundredths AS (
    SELECT *, (20000 * won + sample_size) // (2 * sample_size) AS holding,
           (20000 * others_won + others) // nullif(2 * others, 0) AS lacking
    FROM counted
)
SELECT set_name, archetype, opponent_archetype, card_name, sample_size,
       holding / 100 AS win_rate_with_card, lacking / 100 AS win_rate_without_card,
       (holding - lacking) / 100 AS relevance_score,
       sign(won_copies) * ((20 * abs(won_copies) + won) // nullif(2 * won, 0)) / 10
           AS suggested_quantity
FROM hundredths
