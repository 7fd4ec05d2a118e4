WITH shares AS (
    SELECT *, (20000 * decks + field) // (2 * field) AS hundredths FROM monthly_shares
)
SELECT s.tournament_month, s.archetype, s.hundredths / 100 AS meta_share,
       p.hundredths / 100 AS previous_share, (s.hundredths - p.hundredths) / 100 AS share_change,
       rank() OVER (PARTITION BY s.tournament_month ORDER BY s.decks DESC)::INT AS share_rank
FROM shares s
LEFT JOIN shares p
  ON p.archetype = s.archetype AND p.tournament_month = s.tournament_month - INTERVAL 1 MONTH
WHERE s.tournament_month >= s.since
