-- Every current deck with its archetype, date and set, null where it has none.
SELECT d.row_id AS deck_id, md5(d.player || '-' || d.tournament) AS participant_id,
       d.tournament, d.player, f.archetype, f.sub_archetype, t.tournament_date,
       date_trunc('month', t.tournament_date)::DATE AS tournament_month, t.set_name
FROM current_decks d
LEFT JOIN rule_fits f ON f.deck_id = d.row_id AND f.place = 1
LEFT JOIN tournament_sets t ON t.tournament_url = d.tournament
