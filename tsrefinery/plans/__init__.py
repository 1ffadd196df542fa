"""Domain jobs over the landed series data, built from the generic operators."""
