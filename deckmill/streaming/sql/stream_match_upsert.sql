SELECT tournament, round, p1, s.p2, s.result, s.load_id,
       count(*) AS versions, min(v.loaded_at) AS first_loaded_at
FROM current_sides s JOIN participant_matches v USING (tournament, round, p1)
GROUP BY ALL
