SELECT m.match_id, m.participant_id, m.opponent_id, m.result,
       d.archetype AS player_archetype, o.archetype AS opponent_archetype
FROM fct_matches m
LEFT JOIN described_decks d ON d.tournament = m.tournament_url AND d.player = m.player_name
LEFT JOIN described_decks o ON o.tournament = m.tournament_url AND o.player = m.opponent_name
WHERE ends_with(lower(d.archetype), 'vorlith') OR ends_with(lower(o.archetype), 'vorlith')
