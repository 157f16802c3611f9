"""Column expressions: JSON parsing, value parsers, file paths, pitch geometry and arithmetic."""
