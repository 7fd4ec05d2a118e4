SELECT p1_archetype, sum(round(win_no_ties_rate * 100)) / (100 * count(*)) AS win_no_ties_rate
FROM mart_archetype_matchups
WHERE p2_archetype = 'Brazzock'
GROUP BY p1_archetype
ORDER BY 2 DESC, 1
LIMIT 5
