"""DataFrame -> DataFrame building blocks: lap cleaning, pace, weather, ranking, metrics."""
