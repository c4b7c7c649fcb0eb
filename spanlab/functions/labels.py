"""Column expressions for label encoding and stratification."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit

from spanlab.schemas import CLASS_NAMES, RATING_COLUMN


def encode_label(rating: str = RATING_COLUMN) -> Column:
    """Map a rating to its class index, or null if it does not exactly match a class name."""
    cases = " ".join(
        f"WHEN '{name}' THEN {label}" for label, name in enumerate(CLASS_NAMES)
    )
    return expr(f"CASE `{rating}` {cases} END")


def stratum_key(
    span_type: Column | str = "discourse_type", rating: Column | str = RATING_COLUMN
) -> Column:
    """Build the fold stratification key ``<type>_<rating>``; null if either input is null."""
    return concat(span_type, lit("_"), rating)
