WITH judged AS (
    SELECT meta_rank, place = 1 AS won, EXISTS (
        SELECT 1 FROM rule_fits o
        WHERE o.deck_id = f.deck_id AND o.archetype <> f.archetype
          AND (o.card_name_2 IS NULL) = (f.card_name_2 IS NULL)) AS contested
    FROM rule_fits f
)
SELECT meta_rank, archetype, sub_archetype, count(won) AS decks_fitting,
       count(*) FILTER (won) AS decks_won, count(*) FILTER (won AND contested) AS decks_contested,
       CASE WHEN decks_fitting = 0 THEN 'dead' WHEN decks_won = 0 THEN 'shadowed' ELSE 'used' END
           AS status
FROM archetype_rules LEFT JOIN judged USING (meta_rank)
GROUP BY meta_rank, archetype, sub_archetype
