"""Stage wiring from landed tables to the model input, and one job per published query."""
