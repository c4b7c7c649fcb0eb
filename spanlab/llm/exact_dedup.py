"""Exact text deduplication using content-defined chunking.

Chunk boundaries fall where a hash of the last eight bytes is below a threshold, so a passage is
chunked the same way regardless of its position. Chunk ids are counted first, since an id that
occurs once cannot collide. Chunks with repeated ids are deduplicated by content, which is the only
text that is shuffled. This reveals the ambiguous ids: those that map to more than one content.

A text's *recipe* is its list of chunk ids, with the chunk content inlined wherever the id is
ambiguous. Two texts are therefore equal if and only if their recipes are, even with hash collisions.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator, Set
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, struct

from spanlab.execution import collect_bounded, materialize, temporary_tables
from spanlab.llm.arrays import GOLDEN_GAMMA
from spanlab.llm.frames import (
    prepare_for_udf,
    apply_text_udf,
    select_id_and_text,
    slice_batches,
    with_struct_fields,
)
from spanlab.llm.words import to_utf8_buffer, sliding_uint64_view
from spanlab.operators.joins import lookup_join

# With 8-byte ids, 100 TB of text (10**11 chunks) produces about 300 ambiguous ids.
MAX_AMBIGUOUS_IDS = 2**20
# Repeated ids are broadcast as a bitmap filter with BITS_PER_ID bits per id, capped at 32 MB. As it
# fills up, false positives cause extra chunks to be verified, but there are no false negatives.
BITS_PER_ID, MAX_BITMAP_BITS = 32, 2**28


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks averaging ``min_bytes + gap_bytes``, capped at ``max_bytes``."""

    min_bytes: int = 256
    gap_bytes: int = 1024
    max_bytes: int = 8192
    id_bytes: int = 8

    def __post_init__(self) -> None:
        if not (
            8 <= self.min_bytes <= self.max_bytes
            and self.gap_bytes > 1
            and self.id_bytes > 0
        ):
            raise ValueError(f"these chunk sizes do not fit together: {self}")

    def cut(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text."""
        data, offsets = to_utf8_buffer(texts)
        is_boundary = sliding_uint64_view(data) * GOLDEN_GAMMA < np.uint64(
            2**64 // self.gap_bytes
        )
        bounds = [*(np.flatnonzero(is_boundary) + 8).tolist(), len(data)]
        content = data.tobytes()
        for start, text_end in zip(offsets.tolist(), offsets[1:].tolist()):
            chunks = []
            while start < text_end:
                next_boundary = bounds[
                    bisect_left(bounds, min(start + self.min_bytes, text_end))
                ]
                chunks.append(
                    content[
                        start : min(next_boundary, start + self.max_bytes, text_end)
                    ]
                )
                start += len(chunks[-1])
            yield chunks

    def identify(self, chunk: bytes) -> bytes:
        return hashlib.sha256(chunk).digest()[: self.id_bytes]


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Group identical texts and mark the row with the largest ``doc_id`` in each group as kept.

    Returns one row per input row, with ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``n_chunks``.

    Texts of any length are compared in full, without normalization, and null text is treated as
    empty. Null ids sort lowest. Duplicate rows are all counted, and exactly one row per group is
    kept. Empty input gives an empty result. Other columns are ignored.
    """
    docs = prepare_for_udf(select_id_and_text(docs))
    with temporary_tables(docs.sparkSession) as persist:
        recipes = _build_chunk_recipes(docs, chunker, ambiguous=frozenset())
        id_counts = (
            recipes.selectExpr("explode(chunk_ids) AS chunk_id")
            .groupBy("chunk_id")
            .count()
        )
        chunks = distinct_chunks(docs, chunker, among=id_counts.filter("count > 1"))
        collisions = chunks.groupBy("chunk_id").count().filter("count > 1")
        if rows := collect_bounded(
            collisions, MAX_AMBIGUOUS_IDS, "ambiguous ids; raise id_bytes"
        ):
            recipes = _build_chunk_recipes(
                docs, chunker, ambiguous={bytes(row.chunk_id) for row in rows}
            )

        groups = recipes.groupBy("recipe").agg(
            expr("max(rank) top"), expr("count(*) n_rows")
        )
        duplicates = materialize(groups.filter("n_rows > 1"))
        result = lookup_join(
            recipes, duplicates, "recipe", how="left", count="n_rows"
        ).selectExpr(
            "doc_id",
            "coalesce(top, rank).doc_id AS keep_id",
            "coalesce(n_rows, 1) AS group_size",
            "coalesce(top.serial = rank.serial, true) AS kept",
            "text_sha256",
            "n_chunks",
        )
        return persist(result)


def distinct_chunks(
    docs: DataFrame, chunker: Chunker = Chunker(), among: DataFrame | None = None
) -> DataFrame:
    """Return the ``chunk_id`` and ``content`` of each distinct chunk across all texts.

    If ``among`` is given, chunks are filtered to its ``chunk_id`` values. The filter is
    approximate, so the result may include false positives.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(
        b"\xff" if among is None else _build_bitmap(among)
    )

    def is_candidate(chunk_id: bytes) -> bool:
        byte, bit = divmod(crc32(chunk_id) % (8 * len(bitmap.value)), 8)
        return bool(bitmap.value[byte] >> bit & 1)

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            unique_chunks = {
                chunk for chunks in chunker.cut(batch["text"]) for chunk in chunks
            }
            id_chunk_pairs = zip(map(chunker.identify, unique_chunks), unique_chunks)
            if candidates := [pair for pair in id_chunk_pairs if is_candidate(pair[0])]:
                yield pa.record_batch(list(zip(*candidates)), ["chunk_id", "content"])

    return (
        docs.select("text")
        .mapInArrow(extract_chunks, "chunk_id binary, content binary")
        .distinct()
    )


def _build_chunk_recipes(
    docs: DataFrame, chunker: Chunker, ambiguous: Set[bytes]
) -> DataFrame:
    """Materialize each row's ``recipe`` and ``chunk_ids``, along with a unique ``rank``."""

    def encode_chunk(chunk: bytes, chunk_id: bytes) -> bytes:
        return (
            b"=%d:%b" % (len(chunk), chunk)
            if chunk_id in ambiguous
            else b"#" + chunk_id
        )

    def compute_recipes(texts: pa.Array) -> tuple[list, ...]:
        chunked_texts = list(chunker.cut(texts))
        ids = [list(map(chunker.identify, chunks)) for chunks in chunked_texts]
        recipes = [
            b"".join(map(encode_chunk, *pair)) for pair in zip(chunked_texts, ids)
        ]
        digests = [
            hashlib.sha256(b"".join(chunks)).hexdigest() for chunks in chunked_texts
        ]
        return recipes, ids, digests, list(map(len, chunked_texts))

    schema = "recipe binary, chunk_ids array<binary>, text_sha256 string, n_chunks long"
    rank = struct("doc_id", monotonically_increasing_id().alias("serial"))
    docs_with_recipes = with_struct_fields(
        docs, apply_text_udf("text", compute_recipes, schema)
    )
    return materialize(docs_with_recipes.drop("text").withColumn("rank", rank))


def _build_bitmap(ids: DataFrame) -> bytes:
    ids = materialize(ids.selectExpr("crc32(chunk_id) AS hash"))
    n_bits = min(2 ** (BITS_PER_ID * ids.count() + 63).bit_length(), MAX_BITMAP_BITS)
    word_masks = ids.groupBy(expr(f"int(hash % {n_bits} div 64) AS word"))
    word_masks = word_masks.agg(
        expr("bit_or(shiftleft(1L, int(hash % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bitmap.tobytes()
