"""DataFrame -> DataFrame operators over triple tables."""
