"""Column expressions: rounding, age bands, labels and the components of population change."""
