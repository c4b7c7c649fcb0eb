"""Split a CSV file into record-aligned byte ranges, even when fields contain line breaks.

Whether a line break ends a record depends on every preceding quote. However, a split can start in
only two states, inside or outside a quoted field, so tasks summarize each split for both in one
pass. A prefix scan over these summaries, a few numbers per split, then resolves each split's actual
state, the offset of its first record and the number of preceding records.

Quoting follows Python's ``csv`` module, including for stray quotes. For a run of consecutive quotes
this reduces to three rules: an even-length run leaves the state unchanged; an odd-length run right
after a comma or line break toggles it; any other odd-length run closes a field or is literal text,
and so resets the state to outside quotes.
"""

from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from spanlab.sources import filesystem

QUOTE, COMMA, CR, LF = b'",\r\n'
LOOK_AHEAD_BYTES = 2**12
# Splits are scanned in chunks of this size, as scanning uses many times the input size in memory.
PIECE_BYTES = 2**20

_SPLIT_SUMMARY_TYPE = pa.struct(
    {"first_record": pa.int64(), "n_records": pa.int64(), "state": pa.int32()}
)


class SplitSummary(NamedTuple):
    """Summary of the records starting in a split, and its final ``state`` (1 if inside quotes)."""

    first_record: int | None
    n_records: int
    state: int


def compute_record_ranges(
    files_df: DataFrame, split_bytes: int, n_tasks: int
) -> DataFrame:
    """Split each ``file`` of positive ``size`` into ranges: ``start``, ``stop`` and ``n_before``.

    A range covers the records that start in one split; ``n_before`` counts the preceding records in
    the file. If a file has a decompressed ``copy``, sizes and offsets refer to that copy.
    """

    @arrow_udf("array<struct<first_record: bigint, n_records: bigint, state: int>>")
    def summarize_splits(uris: pa.Array, starts: pa.Array) -> pa.Array:
        def iter_summaries() -> Iterator[list[SplitSummary]]:
            for uri, start in zip(uris.to_pylist(), starts.to_pylist()):
                store, path = filesystem.open_store(uri)
                with store.open_input_file(path) as file:
                    yield summarize_split(file, start, start + split_bytes)

        return pa.array(iter_summaries(), pa.list_(_SPLIT_SUMMARY_TYPE))

    over_clause = "OVER (PARTITION BY file ORDER BY split)"
    return (
        files_df.selectExpr(
            "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS split"
        )
        .repartition(n_tasks)
        .withColumn("outcomes", summarize_splits(coalesce("copy", "file"), "split"))
        # A split preserves the state, toggles it, or sets it unconditionally. The state after a
        # split is therefore the parity of the toggles since the last split that set it.
        .selectExpr(
            "*", "outcomes[0].state AS turn", "turn = outcomes[1].state AS sets"
        )
        .selectExpr("*", f"sum(turn) {over_clause} AS turns")
        .selectExpr(
            "*", f"(turns - max(if(sets, turns - turn, 0)) {over_clause}) % 2 AS state"
        )
        .selectExpr("*", f"outcomes[int(lag(state, 1, 0) {over_clause})] AS own")
        .filter("own.n_records > 0")
        .selectExpr(
            "file",
            "own.first_record AS start",
            f"coalesce(lead(own.first_record) {over_clause}, size) AS stop",
            f"sum(own.n_records) {over_clause} - own.n_records AS n_before",
            "copy",
        )
    )


def summarize_split(file: pa.NativeFile, start: int, stop: int) -> list[SplitSummary]:
    """Summarize a byte range for both initial states: outside quotes, then inside quotes."""
    summaries = [SplitSummary(None, 0, initial_state) for initial_state in (0, 1)]
    for offset in range(start, min(stop, file.size()), PIECE_BYTES):
        chunk_summaries = _summarize_chunk(
            file, offset, min(offset + PIECE_BYTES, stop)
        )
        summaries = [_joined(acc, chunk_summaries[acc.state]) for acc in summaries]
    return summaries


def _joined(earlier: SplitSummary, later: SplitSummary) -> SplitSummary:
    first_record = earlier.first_record if earlier.n_records else later.first_record
    return SplitSummary(first_record, earlier.n_records + later.n_records, later.state)


def _summarize_chunk(file: pa.NativeFile, start: int, stop: int) -> list[SplitSummary]:
    content_start = 0
    if start <= len(BOM_UTF8) and file.read_at(len(BOM_UTF8), 0) == BOM_UTF8:
        content_start = len(BOM_UTF8)
    start = max(start, content_start)
    stop = max(min(stop, file.size()), content_start)
    # Prepend one byte of lookbehind to tell whether the first byte can start a field or record.
    if start == content_start:
        data = np.frombuffer(b"\n" + file.read_at(stop - start, start), np.uint8)
    else:
        data = np.frombuffer(file.read_at(stop - start + 1, start - 1), np.uint8)

    is_line_break = (data == LF) | (data == CR)
    line_starts = np.flatnonzero(is_line_break[:-1] & ~is_line_break[1:]) + 1
    run_starts = _find_odd_quote_runs(data, file, stop)
    run_indices = np.arange(len(run_starts))
    is_toggle = is_line_break[run_starts - 1] | (data[run_starts - 1] == COMMA)
    last_reset = np.maximum.accumulate(np.where(is_toggle, -1, run_indices))
    summaries = []
    for initial_state in (0, 1):
        states = np.append(
            initial_state,
            (run_indices - last_reset + initial_state * (last_reset < 0)) % 2,
        )
        record_starts = (
            line_starts[states[np.searchsorted(run_starts, line_starts)] == 0]
            + start
            - 1
        )
        first_record = record_starts.item(0) if len(record_starts) else None
        summaries.append(
            SplitSummary(first_record, len(record_starts), states.item(-1))
        )
    return summaries


def _find_odd_quote_runs(
    data: np.ndarray, file: pa.NativeFile, stop: int
) -> np.ndarray:
    """Return offsets of odd-length quote runs. A run belongs entirely to the split it starts in."""
    quote_offsets = np.flatnonzero(data == QUOTE)
    first_quote_indices = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    starts = quote_offsets[first_quote_indices]
    lengths = np.diff(first_quote_indices, append=len(quote_offsets))
    if data[-1] == QUOTE and starts[-1] > 0:
        for offset in range(stop, file.size(), LOOK_AHEAD_BYTES):
            lookahead = file.read_at(LOOK_AHEAD_BYTES, offset)
            lengths[-1] += len(lookahead) - len(remainder := lookahead.lstrip(b'"'))
            if remainder:
                break
    return starts[(starts > 0) & (lengths % 2 == 1)]
