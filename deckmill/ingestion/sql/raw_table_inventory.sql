WITH named AS (
    SELECT tournament_page AS url FROM tournaments
    UNION SELECT tournament_link FROM tournament_participants
    UNION SELECT tournament FROM participant_deck
    UNION SELECT tournament FROM participant_matches
)
SELECT url AS tournament_url,
       EXISTS (SELECT 1 FROM tournaments WHERE tournament_page = url) AS listed,
       (SELECT count(*) FROM current_standings WHERE tournament_link = url) AS standings_rows,
       (SELECT count(*) FROM current_decks WHERE tournament = url) AS decks,
       (SELECT count(*) FROM current_lines WHERE tournament = url) AS card_lines,
       (SELECT count(*) FROM current_sides WHERE tournament = url) AS match_rows
FROM named
WHERE url IS NOT NULL
