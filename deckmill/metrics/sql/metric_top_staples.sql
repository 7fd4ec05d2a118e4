SELECT card_name, sum(round(inclusion_rate * 100)) / (100 * count(*)) AS avg_inclusion_rate
FROM mart_archetype_card_staples
WHERE archetype = 'Quenmoth'
GROUP BY card_name
ORDER BY 2 DESC, 1
LIMIT 10
