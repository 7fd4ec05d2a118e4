WITH sides AS (
    SELECT grouping(set_name, archetype, sub_archetype) AS rolled, set_name, archetype, sub_archetype,
           count(*) AS total_matches, count(*) FILTER (result = 'WIN') AS wins,
           count(DISTINCT player) AS players
    FROM described_sides
    WHERE archetype IS NOT NULL
    GROUP BY ROLLUP (set_name, archetype, sub_archetype)
), means AS (
    SELECT grouping(set_name, archetype, sub_archetype) AS rolled, set_name, archetype, sub_archetype,
           avg(win_rate) AS avg_win_rate
    FROM mart_archetype_stats
    GROUP BY ROLLUP (set_name, archetype, sub_archetype)
)
SELECT CASE s.rolled WHEN 0 THEN 'variant' WHEN 1 THEN 'archetype' WHEN 3 THEN 'set' ELSE 'all' END
           AS group_level,
       s.* EXCLUDE (rolled), 100 * wins / total_matches AS weighted_win_rate, avg_win_rate
FROM sides s JOIN means m
  ON s.rolled = m.rolled AND s.set_name IS NOT DISTINCT FROM m.set_name
 AND s.archetype IS NOT DISTINCT FROM m.archetype
 AND s.sub_archetype IS NOT DISTINCT FROM m.sub_archetype
WHERE total_matches > 0
