SELECT * FROM fct_matches
