"""Column expressions: term naming rules, XML escaping and statistics."""
