"""Landing tables, CSV landing and the layered table warehouse."""
