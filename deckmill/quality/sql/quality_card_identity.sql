SELECT if(card_code IS NULL, 'creature_without_code', 'code_on_other_kind') AS check_name,
       card_name, card_kind, count(*) AS violations
FROM fct_deck_composition
WHERE if(card_code IS NULL, card_kind = 'creature', card_kind IN ('trainer', 'energy'))
GROUP BY ALL
UNION ALL
SELECT 'several_ids', card_name, card_kind, count(DISTINCT card_id) AS ids
FROM dim_cards
GROUP BY card_name, card_kind
HAVING ids > 1 AND card_kind IN ('trainer', 'energy')
