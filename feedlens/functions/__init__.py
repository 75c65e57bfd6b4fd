"""Column expressions: text cleaning, wire-format decoding and encoding, hooks."""
