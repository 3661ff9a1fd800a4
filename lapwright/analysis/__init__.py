"""Analytical queries on laps, races, pit stops, weather, circuits and drivers."""
