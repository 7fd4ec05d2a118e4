WITH compared AS (
    SELECT tournament_link, name, record,
           regexp_extract(record, '^(\d{1,9}) - (\d{1,9}) - (\d{1,9})(?:\D|$)', ['w', 'l', 't'])
               AS stated,
           count(*) FILTER (result = 'WIN') AS wins,
           count(*) FILTER (result = 'LOSS') AS losses,
           count(*) FILTER (result = 'TIE') AS ties
    FROM current_standings JOIN current_sides ON tournament = tournament_link AND p1 = name
    GROUP BY tournament_link, name, record
)
SELECT tournament_link, name, record, try_cast(stated.w AS BIGINT) AS stated_wins,
       try_cast(stated.l AS BIGINT) AS stated_losses, try_cast(stated.t AS BIGINT) AS stated_ties,
       wins, losses, ties
FROM compared
WHERE (stated_wins = wins AND stated_losses = losses AND stated_ties = ties) IS NOT TRUE
