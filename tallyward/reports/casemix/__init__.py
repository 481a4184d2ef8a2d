"""Case mix (mean DRG weight) as reported by the hubs, and the impact of hospital-acquired conditions on it."""

__all__ = []
