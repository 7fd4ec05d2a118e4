SELECT s.tournament, s.round, s.p1, s.p2, s.result,
       CASE WHEN s.p2 = '' THEN 'no_opponent'
            WHEN s.p2 = s.p1 THEN 'self_match'
            WHEN m.p1 IS NULL THEN 'no_mirror'
            WHEN m.p2 <> s.p1 THEN 'other_opponent'
            WHEN [s.result, m.result] NOT IN (['WIN', 'LOSS'], ['LOSS', 'WIN'], ['TIE', 'TIE'])
                THEN 'result_conflict' END AS issue,
       if(issue IN ('other_opponent', 'result_conflict'), m.result, NULL) AS mirror_result
FROM current_sides s
LEFT JOIN current_sides m ON m.tournament = s.tournament AND m.round = s.round AND m.p1 = s.p2
WHERE issue IS NOT NULL
