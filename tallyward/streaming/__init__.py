"""Tables updated incrementally by Structured Streaming as extracts arrive."""

from tallyward.streaming.code_rejections import CodeRejections
from tallyward.streaming.current_visits import CurrentVisits
from tallyward.streaming.extract_arrivals import ExtractArrivals
from tallyward.streaming.monthly_queries import MonthlyQueries
from tallyward.streaming.precision_history import PrecisionHistory

# Streams that read the extract tables' Parquet files.
LIVE_TABLES = {
    "code_rejections": CodeRejections,
    "current_visits": CurrentVisits,
    "extract_arrivals": ExtractArrivals,
    "monthly_queries": MonthlyQueries,
    "precision_history": PrecisionHistory,
}
# Streams that read the raw report files.
FILE_STREAMS = {}
