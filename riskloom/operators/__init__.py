"""DataFrame operators and ML stages of the modelling workflow."""
