SELECT tournament, player, decklist_link, load_id, count(name) AS card_lines,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity, origin
FROM merged_deck_versions LEFT JOIN merged_card_lines USING (tournament, player)
GROUP BY ALL
