"""Domain-agnostic distributed operators: running sums, quantiles, sampling and nearest-neighbour search."""
