"""DataFrame operators: windows, model, rules, rollups, frontier, economics and quality checks."""
