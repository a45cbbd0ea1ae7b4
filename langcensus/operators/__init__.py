"""Domain-independent DataFrame operators: joins, graph traversals, sketches and checks."""
