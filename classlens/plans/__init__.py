"""Reports and datasets built from the input tables."""
