"""The graph that links patients to their stroke outcomes."""
