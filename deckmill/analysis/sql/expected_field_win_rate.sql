WITH shares AS (
    SELECT set_name, archetype, count(*) / sum(count(*)) OVER (PARTITION BY set_name) AS share
    FROM described_decks
    WHERE archetype IS NOT NULL
    GROUP BY set_name, archetype
), rates AS (
    SELECT set_name, archetype, opponent_archetype, avg((result = 'WIN')::INT) AS rate
    FROM described_sides
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT a.set_name, a.archetype, 100 * a.share AS field_share,
       100 * sum(b.share * coalesce(rate, 0.5)) AS expected_win_rate,
       100 * sum(if(rate IS NULL, 0, b.share)) AS covered_share
FROM shares a
JOIN shares b ON b.set_name = a.set_name
LEFT JOIN rates r
  ON r.set_name = a.set_name AND r.archetype = a.archetype AND r.opponent_archetype = b.archetype
GROUP BY a.set_name, a.archetype, a.share
