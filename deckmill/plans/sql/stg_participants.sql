SELECT * FROM dim_participants
