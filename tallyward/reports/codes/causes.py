"""Attribute a code's low acceptance rate to either the suggestion engine or coder adoption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tallyward.functions.measures import (
    TARGET_PRECISION_PERCENT,
    LOW_PRECISION_PERCENT,
    precision_at_most,
    sums,
)
from tallyward.operators.joins import null_safe_join
from tallyward.reports.codes.lines import get_coder_code_lines
from tallyward.reports.codes.rates import MIN_SUGGESTED
from tallyward.reports.precision.coders import LOW_VOLUME_THRESHOLD
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

_COUNT_COLUMNS = ("suggested", "accepted")
_CODER_KEYS = ("qtr", "ip_op", "coder_id")


def _flag_adopters(code_counts: DataFrame) -> DataFrame:
    """Flag coder-code pairs where the coder meets the precision target and volume threshold across their other codes."""
    coder_totals = code_counts.groupBy(*_CODER_KEYS).agg(
        *[F.sum(name).alias(f"all_{name}") for name in _COUNT_COLUMNS]
    )
    suggested, accepted = (
        (col(f"all_{name}") - col(name)).cast("decimal(20,0)")
        for name in _COUNT_COLUMNS
    )
    is_adopter = (suggested > LOW_VOLUME_THRESHOLD) & (
        accepted * 100 >= suggested * TARGET_PRECISION_PERCENT
    )
    code_totals = code_counts.groupBy(*_CODER_KEYS, "code").agg(*sums(*_COUNT_COLUMNS))
    return null_safe_join(code_totals, coder_totals, _CODER_KEYS).select(
        *_CODER_KEYS, "code", is_adopter.alias("adopts")
    )


def code_refusal_cause(extracts: Extracts) -> DataFrame:
    """Classify each hub's low-precision codes by their acceptance among adopters (coders who accept other suggestions).

    The ``cause`` is ``engine`` if adopters also reject the code, ``adoption`` if they accept it, and ``unclear`` if they
    received too few suggestions. Inpatient and outpatient engines are evaluated separately.
    """
    lines = get_coder_code_lines(extracts, min_suggested=1).dropna(subset="code")
    code_counts = materialise(
        lines.groupBy(*_CODER_KEYS, "code", "hub").agg(*sums(*_COUNT_COLUMNS))
    )
    suggested, accepted = (
        col(f"adopter_{name}").cast("decimal(20,0)") for name in _COUNT_COLUMNS
    )
    cause = when(suggested < MIN_SUGGESTED, "unclear").when(
        accepted * 100 <= suggested * LOW_PRECISION_PERCENT, "engine"
    )
    return (
        null_safe_join(code_counts, _flag_adopters(code_counts), [*_CODER_KEYS, "code"])
        .groupBy("qtr", "hub", "ip_op", "code")
        .agg(
            count("*").alias("n_coders"),
            *sums(*_COUNT_COLUMNS),
            count_if("adopts").alias("n_adopters"),
            *[
                F.sum(when(col("adopts"), col(name)).otherwise(0)).alias(
                    f"adopter_{name}"
                )
                for name in _COUNT_COLUMNS
            ],
        )
        .filter(
            (col("suggested") >= MIN_SUGGESTED)
            & precision_at_most(LOW_PRECISION_PERCENT)
        )
        .withColumn("cause", cause.otherwise("adoption"))
    )
