SELECT * FROM fct_matches WHERE result NOT IN ('WIN', 'LOSS', 'TIE')
