SELECT set_name, archetype, opponent_archetype, card_name AS suggested_card,
       (SELECT min(card_kind) FROM dim_cards c WHERE c.card_name = l.card_name) AS card_kind,
       sample_size, win_rate_with_card, win_rate_without_card, suggested_quantity, relevance_score
FROM matchup_card_lift l
WHERE relevance_score > 5
  AND NOT regexp_full_match(
      card_name, '(Fire|Water|Grass|Lightning|Psychic|Fighting|Darkness|Metal) Energy')
  AND NOT EXISTS (
      SELECT 1 FROM mart_archetype_card_staples s
      WHERE s.archetype = l.archetype AND s.card_name = l.card_name AND s.inclusion_rate >= 50)
  AND EXISTS (
      SELECT 1 FROM mart_cards_used u
      WHERE u.card_name = l.card_name
        AND 2 * u.decks_containing < (SELECT count(*) FROM dim_deck_archetypes))
QUALIFY row_number() OVER (
    PARTITION BY set_name, archetype, opponent_archetype
    ORDER BY relevance_score DESC, card_name) <= 5
