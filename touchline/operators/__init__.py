"""DataFrame transformations from sessions and orders to journeys, credits and reports."""
