-- Pit figures beside race pace, for the teams that stopped.
SELECT * FROM team_pit_stats LEFT JOIN team_lap_stats USING (team_name, year)
