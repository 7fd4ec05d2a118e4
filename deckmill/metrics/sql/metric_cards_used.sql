SELECT card_name, card_kind, sum(total_used)::BIGINT AS total_used,
       sum(decks_containing)::BIGINT AS decks_containing
FROM mart_cards_used
GROUP BY card_name, card_kind
