WITH moves AS (
    SELECT d.archetype AS old_archetype, d.sub_archetype AS old_sub_archetype,
           r.archetype AS new_archetype, r.sub_archetype AS new_sub_archetype
    FROM name_sets d
    LEFT JOIN load_rule_file r
      ON list_contains(cards, card_name_1)
     AND list_contains(cards, coalesce(card_name_2, card_name_1))
    QUALIFY row_number() OVER (PARTITION BY deck_id ORDER BY card_name_2 IS NULL, meta_rank) = 1
)
SELECT *, count(*) AS decks,
       old_archetype IS DISTINCT FROM new_archetype
       OR old_sub_archetype IS DISTINCT FROM new_sub_archetype AS changed
FROM moves
GROUP BY ALL
