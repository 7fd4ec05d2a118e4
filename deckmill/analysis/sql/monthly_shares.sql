-- Each archetype's decks and the whole field in every month with decks, also before its first.
WITH fields AS (
    SELECT tournament_month, count(*) AS field
    FROM described_decks WHERE tournament_month IS NOT NULL GROUP BY ALL
), debuts AS (
    SELECT archetype, min(tournament_month) AS since
    FROM described_decks WHERE archetype IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM described_decks d
           WHERE d.tournament_month = f.tournament_month AND d.archetype = a.archetype) AS decks
FROM fields f, debuts a
