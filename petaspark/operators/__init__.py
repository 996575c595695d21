"""DataFrame operators: joins, lookups, id assignment and spatial placement."""
