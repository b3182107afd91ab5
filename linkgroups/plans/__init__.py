"""Graph jobs composed from the operators: components, round history, statistics."""
