SELECT * FROM dim_tournaments
