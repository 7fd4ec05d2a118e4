-- The true counts that the card sketches estimate.
WITH uses AS (
    SELECT card_name, tournament_month, player FROM deck_names JOIN described_decks USING (deck_id)
), months AS (
    SELECT card_name, tournament_month, count(*) AS decks FROM uses GROUP BY ALL
)
SELECT m.card_name, m.tournament_month, m.decks, count(DISTINCT u.player) AS players
FROM months m JOIN uses u
  ON u.card_name = m.card_name
 AND u.tournament_month BETWEEN m.tournament_month - INTERVAL 2 MONTH AND m.tournament_month
GROUP BY ALL
