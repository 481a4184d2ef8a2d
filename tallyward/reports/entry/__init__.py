"""Reports on code entry method: from a suggestion, by the documentation team, or manually."""

__all__ = []
