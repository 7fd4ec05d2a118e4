-- Every side whose player has a deck, with that deck and the opponent's archetype.
SELECT d.*, s.round, s.p2 AS opponent, s.result,
       o.archetype AS opponent_archetype, o.sub_archetype AS opponent_sub_archetype
FROM current_sides s
JOIN described_decks d ON d.tournament = s.tournament AND d.player = s.p1
LEFT JOIN described_decks o ON o.tournament = s.tournament AND o.player = s.p2
