SELECT d.tournament AS tournament_url, d.player AS player_name, d.archetype,
       p.tournament AS previous_url, p.archetype AS previous_archetype,
       (d.tournament_date - p.tournament_date)::INT AS days_between,
       len(list_distinct(d.cards || p.cards)) - len(p.cards) AS cards_added,
       len(p.cards) - len(list_intersect(d.cards, p.cards)) AS cards_removed
FROM name_sets d
LEFT JOIN name_sets p ON p.player = d.player AND p.tournament_date < d.tournament_date
WHERE d.tournament_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.deck_id ORDER BY p.tournament_date DESC, p.tournament) = 1
