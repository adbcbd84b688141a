"""Column-level building blocks: time parsing, geodesic distance, seeded
draws and scalar tail probabilities."""
