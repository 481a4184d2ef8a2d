"""Statistical models of coder behaviour. Cases are aggregated in Spark; only fixed-size aggregates are collected."""

from tallyward.models.improvement import improvement_effect
from tallyward.models.peer_groups import coder_peer_groups
from tallyward.models.refusal import suggestion_refusal_model
from tallyward.models.regression import severity_regression
from tallyward.models.severity_effects import coder_severity_effects

__all__ = [
    "coder_peer_groups",
    "coder_severity_effects",
    "improvement_effect",
    "severity_regression",
    "suggestion_refusal_model",
]
