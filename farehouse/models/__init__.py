"""Models trained on trip data. Each aggregates the trips into grouped sums before fitting."""
