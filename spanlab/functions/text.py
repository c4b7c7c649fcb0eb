"""Column expressions for span and essay text. None of them trim whitespace or change case."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, sha2, unhex


def is_non_empty(text: Column | str) -> Column:
    """Return true unless the text is null or empty; whitespace-only text is non-empty."""
    return coalesce(text, lit("")) != ""


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and standalone CR to LF, matching Python's universal newlines mode."""
    line_feed = lit("\n")
    return replace(replace(text, lit("\r\n"), line_feed), lit("\r"), line_feed)


def span_prompt(
    span_type: Column | str = "discourse_type", text: Column | str = "discourse_text"
) -> Column:
    """Build the prompt that precedes the essay: the span's type and text, joined by a space."""
    return concat(span_type, lit(" "), text)


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a grouping or join key.

    Null maps to an empty digest, so null texts match each other but not the empty string.
    """
    return unhex(coalesce(sha2(text, 256), lit("")))
