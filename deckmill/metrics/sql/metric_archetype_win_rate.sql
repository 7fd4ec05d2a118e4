SELECT archetype, avg(win_rate) AS avg_win_rate
FROM mart_archetype_stats
WHERE archetype = 'Vorlith'
GROUP BY archetype
