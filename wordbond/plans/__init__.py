"""Plans: the collocation query, its three stored steps, and runnable queries."""
