SELECT md5(player || '-' || tournament) AS participant_id, md5(tournament) AS tournament_id,
       player AS player_name, tournament AS tournament_url, decklist_link, row_id AS source_id
FROM current_decks
