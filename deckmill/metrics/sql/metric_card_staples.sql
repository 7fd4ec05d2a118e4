SELECT archetype, card_name, sum(decks_with_card)::BIGINT AS decks_with_card,
       sum(total_archetype_decks)::BIGINT AS total_archetype_decks,
       avg(inclusion_rate) AS avg_inclusion_rate, avg(mean_quantity) AS avg_mean_quantity
FROM mart_archetype_card_staples
GROUP BY archetype, card_name
