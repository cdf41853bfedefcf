"""DataFrame operators: cleaning, metrics, reports, prediction, vehicles and sketches."""
