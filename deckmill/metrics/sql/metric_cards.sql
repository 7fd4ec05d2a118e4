SELECT DISTINCT card_name, card_kind FROM dim_cards
