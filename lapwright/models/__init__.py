"""Models fitted on Spark: ratings, pace effects, podium probabilities, lap forecasts and circuit clusters."""
