WITH marked AS (
    SELECT *, load_id = max(load_id) OVER (PARTITION BY tournament, round, p1) AS in_last_load
    FROM participant_matches
)
SELECT tournament, round, p1, count(*) AS raw_rows, count(DISTINCT load_id) AS loads,
       count(DISTINCT (p2, result)) AS variants,
       count(DISTINCT (p2, result)) FILTER (in_last_load) > 1 AS ambiguous
FROM marked
GROUP BY tournament, round, p1
HAVING count(*) > 1
