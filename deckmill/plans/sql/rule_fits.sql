-- Every rule that fits a deck; place 1 is the rule that names it.
SELECT n.deck_id, r.*,
       row_number() OVER (PARTITION BY n.deck_id ORDER BY r.card_name_2 IS NULL, meta_rank) AS place
FROM deck_names n JOIN archetype_rules r ON r.card_name_1 = n.card_name
WHERE r.card_name_2 IS NULL
   OR EXISTS (SELECT 1 FROM deck_names o WHERE o.deck_id = n.deck_id AND o.card_name = card_name_2)
