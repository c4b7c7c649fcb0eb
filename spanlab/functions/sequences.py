"""Column expressions that convert token id sequences to model inputs.

Sequences are *packed* into a single binary value, with each id stored as ``Vocabulary.id_type``.
Spark can then slice, concatenate, shuffle and store a sequence as one block, whereas arrays are
processed element by element. Use :func:`spanlab.operators.samples.unpack_ids` to get arrays.
"""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    concat,
    least,
    lit,
    lpad,
    repeat,
    rpad,
    substr,
    substring,
)

from spanlab.functions.tokens import Vocabulary

PADDING_SIDES = ("left", "right")


def token_budget(max_len: int) -> int:
    """Return how many tokens fit in ``max_len`` after reserving the start and end tokens."""
    if max_len < 2:
        raise ValueError(
            f"max_len must be at least 2 to hold both marks, got {max_len}"
        )
    return max_len - 2


def packed_literal(vocabulary: Vocabulary, *ids: int) -> Column:
    """Pack the given ids into a binary literal."""
    return lit(np.array(ids, vocabulary.id_type).tobytes())


def take_ids(sequence: Column | str, n: Column | int, vocabulary: Vocabulary) -> Column:
    """Return the first ``n`` ids, or the whole sequence if it is shorter."""
    return substring(sequence, 1, n * vocabulary.id_type.itemsize)


def skip_ids(sequence: Column | str, n: Column, vocabulary: Vocabulary) -> Column:
    """Drop the first ``n`` ids; the complement of :func:`take_ids`."""
    return substr(sequence, n * vocabulary.id_type.itemsize + 1)


def add_special_tokens(
    tokens: Column | str, vocabulary: Vocabulary, max_len: int
) -> Column:
    """Add start and end tokens, truncating ``tokens`` on the right to fit ``max_len``."""
    start = packed_literal(vocabulary, vocabulary.start_id)
    end = packed_literal(vocabulary, vocabulary.end_id)
    return concat(start, take_ids(tokens, token_budget(max_len), vocabulary), end)


def length_with_special_tokens(n_tokens: Column | str, max_len: int) -> Column:
    """Return the output length of :func:`add_special_tokens` for ``n_tokens`` input tokens."""
    return least(n_tokens, lit(token_budget(max_len))) + 2


def pad(
    sequence: Column | str,
    width: Column,
    pad_id: int,
    side: str,
    vocabulary: Vocabulary,
) -> Column:
    """Left- or right-pad a sequence to ``width`` ids with ``pad_id``."""
    pad_fn = lpad if _is_left(side) else rpad
    return pad_fn(
        sequence,
        width * vocabulary.id_type.itemsize,
        packed_literal(vocabulary, pad_id),
    )


def attention_mask(
    n_ids: Column | str, n_pad: Column | None = None, side: str = "right"
) -> Column:
    """Build an attention mask array: 1 for each token, 0 for each padding position on ``side``."""
    ones = array_repeat(lit(1), n_ids)
    if n_pad is None:
        return ones
    zeros = array_repeat(lit(0), n_pad)
    return concat(zeros, ones) if _is_left(side) else concat(ones, zeros)


def packed_mask(
    n_ids: Column, width: Column, side: str, vocabulary: Vocabulary
) -> Column:
    """Build an :func:`attention_mask` of length ``width`` in the same packed format as the ids."""
    return pad(_repeat_flag(1, n_ids, vocabulary), width, 0, side, vocabulary)


def segment_ids(n_first: Column | str, n_second: Column | str) -> Column:
    """Build a segment id array: 0 for each token of the first text, then 1 for the second."""
    return concat(array_repeat(lit(0), n_first), array_repeat(lit(1), n_second))


def packed_segments(
    n_first: Column, n_ids: Column, width: Column, side: str, vocabulary: Vocabulary
) -> Column:
    """Build packed segment ids: 0 for padding and the first ``n_first`` tokens, 1 for the rest."""
    segments = concat(
        _repeat_flag(0, n_first, vocabulary),
        _repeat_flag(1, n_ids - n_first, vocabulary),
    )
    return pad(segments, width, 0, side, vocabulary)


def _repeat_flag(flag: int, n: Column, vocabulary: Vocabulary) -> Column:
    """Pack ``n`` zeros or ones. String ``repeat`` copies by doubling; padding copies per id."""
    return repeat(packed_literal(vocabulary, flag).cast("string"), n).cast("binary")


def _is_left(side: str) -> bool:
    if side not in PADDING_SIDES:
        raise ValueError(f"padding side must be one of {PADDING_SIDES}, got {side!r}")
    return side == "left"
