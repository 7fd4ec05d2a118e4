SELECT set_name, card_name, card_code, card_kind,
       sum(quantity)::BIGINT AS total_used, count(DISTINCT deck_id) AS decks_containing
FROM current_lines LEFT JOIN tournament_sets ON tournament_url = tournament
GROUP BY ALL
