SELECT * FROM (VALUES
    ('stg_tournaments', 'staging', (SELECT count(*) FROM stg_tournaments)),
    ('stg_participants', 'staging', (SELECT count(*) FROM stg_participants)),
    ('stg_matches', 'staging', (SELECT count(*) FROM stg_matches)),
    ('stg_deck_cards', 'staging', (SELECT count(*) FROM stg_deck_cards)),
    ('dim_tournaments', 'semantic', (SELECT count(*) FROM dim_tournaments)),
    ('dim_participants', 'semantic', (SELECT count(*) FROM dim_participants)),
    ('fct_matches', 'semantic', (SELECT count(*) FROM fct_matches)),
    ('fct_deck_composition', 'semantic', (SELECT count(*) FROM fct_deck_composition)),
    ('dim_cards', 'semantic', (SELECT count(*) FROM dim_cards)),
    ('dim_card_sets', 'semantic', (SELECT count(*) FROM dim_card_sets)),
    ('dim_deck_archetypes', 'semantic', (SELECT count(*) FROM dim_deck_archetypes)),
    ('mart_archetype_stats', 'consumption', (SELECT count(*) FROM mart_archetype_stats)),
    ('mart_archetype_matchups', 'consumption', (SELECT count(*) FROM mart_archetype_matchups)),
    ('mart_cards_used', 'consumption', (SELECT count(*) FROM mart_cards_used)),
    ('mart_deck_analysis', 'consumption', (SELECT count(*) FROM mart_deck_analysis)),
    ('mart_tournament_analysis', 'consumption', (SELECT count(*) FROM mart_tournament_analysis)),
    ('mart_monthly_meta_shifts', 'consumption', (SELECT count(*) FROM mart_monthly_meta_shifts)),
    ('mart_archetype_card_staples', 'consumption', (SELECT count(*) FROM mart_archetype_card_staples)),
    ('mart_player_lifetime_stats', 'consumption', (SELECT count(*) FROM mart_player_lifetime_stats)),
    ('mart_matchup_suggestions', 'consumption', (SELECT count(*) FROM mart_matchup_suggestions))
) AS counts (model_name, layer, row_count)
