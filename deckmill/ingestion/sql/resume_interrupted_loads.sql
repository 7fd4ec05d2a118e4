WITH stored AS (
    SELECT 'tournaments' AS target_table, [tournament_page] AS natural_key FROM tournaments
    UNION SELECT 'tournament_participants', [tournament_link, name] FROM tournament_participants
    UNION SELECT 'participant_deck', [tournament, player] FROM participant_deck
    UNION SELECT 'participant_matches', [tournament, round, p1] FROM participant_matches
), delivered AS (
    SELECT DISTINCT load_id, target_table, CASE target_table
        WHEN 'tournaments' THEN [doc ->> 'tournament_page']
        WHEN 'tournament_participants' THEN [doc ->> 'tournament_link', doc ->> 'name']
        WHEN 'participant_deck' THEN [doc ->> 'tournament', doc ->> 'player']
        ELSE [doc ->> 'tournament', doc ->> 'Round', doc ->> 'P1'] END AS natural_key
    FROM checked_lines WHERE reason IS NULL
), judged AS (
    SELECT d.load_id, d.target_table,
           s.natural_key IS NULL
           AND d.load_id = min(d.load_id) OVER (PARTITION BY d.target_table, d.natural_key) AS is_new
    FROM delivered d
    LEFT JOIN stored s ON s.target_table = d.target_table AND s.natural_key = d.natural_key
), effects AS (
    SELECT load_id, target_table, count(*) FILTER (is_new) AS new_keys,
           count(*) FILTER (NOT is_new) AS old_keys
    FROM judged GROUP BY ALL
)
SELECT load_id, target_table, count(*) AS lines, count(reason) AS rejected,
       coalesce(any_value(new_keys), 0) AS inserted, coalesce(any_value(old_keys), 0) AS replaced
FROM checked_lines LEFT JOIN effects USING (load_id, target_table)
WHERE reason IS DISTINCT FROM 'unknown_target'
GROUP BY load_id, target_table
