"""Column expressions: split rules, strict integers, JSON event days and money formatting."""
