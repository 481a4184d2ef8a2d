"""Skew-tolerant DataFrame operators that stay distributed when one file, coder or code accounts for most rows."""
