"""Column expressions: predicates, recodes and keyed random draws."""
