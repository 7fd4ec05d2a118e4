WITH reports AS (
    SELECT * FROM described_sides WHERE archetype <> opponent_archetype
), views AS (
    SELECT set_name, tournament, round, player, opponent, archetype, opponent_archetype,
           CASE result WHEN 'WIN' THEN true WHEN 'LOSS' THEN false END AS won
    FROM reports
    UNION
    SELECT set_name, tournament, round, opponent, player, opponent_archetype, archetype,
           CASE result WHEN 'WIN' THEN false WHEN 'LOSS' THEN true END
    FROM reports
), agreed AS (
    SELECT * FROM views QUALIFY count(*) OVER (PARTITION BY tournament, round, player, opponent) = 1
), counted AS (
    SELECT set_name, archetype, opponent_archetype, count(*) AS games, count(*) FILTER (won) AS wins,
           wins / games AS rate, 1.96 * 1.96 / games AS pull,
           sqrt(pull * rate * (1 - rate) + pull * pull / 4) AS reach
    FROM agreed
    WHERE won IS NOT NULL
    GROUP BY set_name, archetype, opponent_archetype
)
SELECT set_name, archetype, opponent_archetype, games, wins,
       100 * (rate + pull / 2 - reach) / (1 + pull) AS lower_bound,
       100 * (rate + pull / 2 + reach) / (1 + pull) AS upper_bound,
       CASE WHEN lower_bound > 50 THEN 'favoured' WHEN upper_bound < 50 THEN 'unfavoured'
            ELSE 'undecided' END AS verdict
FROM counted
