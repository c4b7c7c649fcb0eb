"""Detect training documents that are contaminated with benchmark test items.

Items are indexed with BM25 over word trigrams, and every passage of every document is run as a
query. Passages overlap by 50% and index entries are at most half a passage long, so any occurrence
of an entry falls within a single passage. Each candidate item is then verified using the fraction
of its question and answer words that the matching passages cover.

In scripts that are written without spaces, each character counts as a word.

Documents are scanned once and never shuffled; the index is shipped to the executors instead. A
large index is built in parallel as shards, which are memory-mapped and all probed in the same scan.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_set,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    size,
    substring,
)

from spanlab.execution import collect_bounded, new_scratch_path
from spanlab.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets, ranges
from spanlab.llm.bm25 import ROUNDING_TOLERANCE, Bm25Index
from spanlab.llm.frames import prepare_for_udf, apply_text_udf, select_id_and_text
from spanlab.llm.mapped import make_mmap_loader, write_mmap_object
from spanlab.llm.words import (
    PUNCTUATION_TRANSLATION,
    Words,
    normalize_unicode,
    split_words,
    hash_ngrams_per_text,
    to_utf8_buffer,
)
from spanlab.operators.joins import lookup_join
from spanlab.sources.filesystem import qualified_uri

TERM_WORDS = 3
ENTRY_TERMS = 64
# Target bytes of item text per index shard. A shard uses about 25 times this much memory.
INDEX_BYTES = 2**22
MAX_INDEX_SHARDS = 2**16
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Khmer", "Lao", "Myanmar", "Thai")

_ITEM_FIELDS = ("question", "answer")
_LEAK_SCHEMA = "struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>"


class ContaminationRule(NamedTuple):
    """Thresholds for retrieving and verifying leaked benchmark items.

    An item is a candidate when a passage reaches ``min_score`` of the item's BM25 self-match score.
    It is a leak if at least ``min_overlap`` of its question, its answer or the two combined is
    covered, with at least ``min_words`` matching words.

    Shorter items must be fully covered. One- and two-word items occur in any corpus by chance, so
    they require an exact match, which must span a whole line unless the item is two words with
    punctuation. A question or answer of up to ``max_stock_words`` words that is shared verbatim by
    at least ``min_stock_items`` distinct items, such as "none of the above", is a stock phrase. It
    only counts if ``min_overlap`` of the item's other field is also covered.
    """

    min_score: float = 0.25
    min_overlap: float = 0.4
    min_words: int = 10
    min_stock_items: int = 8
    max_stock_words: int = 24


def split_items(benchmark_df: DataFrame) -> DataFrame:
    """Split ``text`` into ``answer`` (the last sentence) and ``question`` (everything before it)."""
    question = regexp_extract("text", r"(?s)^(.*(?:[.?!:]\s|\n))\s*\S", 1)
    answer = substring("text", F.length(question) + 1, F.length("text"))
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and a ``leaks`` array.

    Each leak holds the item ID, the BM25 score, and the question and answer overlaps. ``items_df``
    must have an integer ``item_id``, a ``question`` and an ``answer``.

    Matching ignores case and punctuation. A null text, question or answer is treated as empty, and
    the overlap with an empty field is null. Rows with the same ID, including null, are reported as
    one document. Duplicate items are reported once. Texts and items can be of any length; those
    with no words never match. If there are no items, nothing is contaminated, and if there are no
    documents, the result is empty. Other columns are ignored.
    """
    docs_df = select_id_and_text(docs_df)
    leaks_df = prepare_for_udf(docs_df).select(
        "doc_id", explode(_detect_leaks(items_df, rule)).alias("leak")
    )
    all_docs_df = docs_df.select("doc_id", lit(None).cast(_LEAK_SCHEMA).alias("leak"))
    leaks = array_sort(collect_set("leak"))
    return (
        leaks_df.union(all_docs_df)
        .groupBy("doc_id")
        .agg((count("leak") > 0).alias("contaminated"), leaks.alias("leaks"))
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop rows whose text leaks a benchmark item, preserving all columns and ignoring IDs."""
    return prepare_for_udf(docs_df).filter(size(_detect_leaks(items_df, rule)) == 0)


def _detect_leaks(items_df: DataFrame, rule: ContaminationRule) -> Column:
    """Return a column of the leaks in ``text``, tokenizing it once for all index shards."""
    load_shards = _build_index(items_df, rule)
    shards = []

    def detect_batch_leaks(texts: pa.Array) -> list[list[list[tuple]]]:
        shards[:] = shards or load_shards()
        query = Query.of(texts)
        return [list(map(list, map(chain, *(shard.leaks(query) for shard in shards))))]

    return apply_text_udf("text", detect_batch_leaks, f"leaks array<{_LEAK_SCHEMA}>")[
        "leaks"
    ]


def _build_index(
    items_df: DataFrame, rule: ContaminationRule
) -> Callable[[], list["ItemIndex"]]:
    """Build the index and return a shard loader. A single shard is shipped in the task closure."""
    if rule.min_score <= 0:
        raise ValueError(f"min_score must be positive, got {rule.min_score}")
    spark = items_df.sparkSession
    text_exprs = (f"coalesce(string({c}), '') AS {c}" for c in _ITEM_FIELDS)
    items_df = items_df.selectExpr("bigint(item_id) AS item_id", *text_exprs).distinct()
    total_bytes = items_df.agg(
        expr("sum(octet_length(question) + octet_length(answer) + 8)")
    ).first()[0]
    items_df = _with_shared_item_counts(items_df)
    n_shards = (total_bytes or 0) // INDEX_BYTES + 1
    if n_shards == 1:
        index = ItemIndex(items_df.toArrow(), rule)
        return lambda: [index]
    index_dir = qualified_uri(spark, new_scratch_path(spark, "index"))

    def build_shard(shard_items: pa.Table) -> pa.Table:
        return pa.table(
            {"name": [write_mmap_object(ItemIndex(shard_items, rule), index_dir)]}
        )

    sharded_df = items_df.selectExpr("*", f"pmod(xxhash64(*), {n_shards}) AS part")
    files_df = (
        sharded_df.repartition(n_shards, "part")
        .groupBy("part")
        .applyInArrow(build_shard, "name string")
    )
    file_names = [
        row.name
        for row in collect_bounded(files_df, MAX_INDEX_SHARDS, "parts of the index")
    ]
    return make_mmap_loader(spark, index_dir, file_names)


def _with_shared_item_counts(items_df: DataFrame) -> DataFrame:
    """Add the number of distinct items that share each question and answer, across all shards."""
    distinct_df = items_df.select(*_ITEM_FIELDS).distinct()
    for field in _ITEM_FIELDS:
        counts_df = distinct_df.groupBy(field).agg(count("*").alias(f"{field}_sharers"))
        items_df = lookup_join(items_df, counts_df, field, count=f"{field}_sharers")
    return items_df


class Query(NamedTuple):
    """A batch of texts with their words and terms. Terms of text ``t`` start at ``offsets[t]``."""

    texts: pa.Array
    words: Words
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Query":
        words = _tokenize_words(texts)
        return cls(texts, words, *hash_ngrams_per_text(words, TERM_WORDS))


class ItemIndex:
    """BM25 index of each item's full text, question and answer, chunked into bounded-size entries.

    Stock phrases are not indexed on their own, since any text containing one would otherwise
    retrieve every item that shares it.
    """

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        texts = pc.binary_join_element_wise(items["question"], items["answer"], " ")
        _, words, terms, self.term_offsets = Query.of(texts)
        n_words = words.counts
        short_items = np.flatnonzero((n_words > 0) & (n_words < TERM_WORDS)).tolist()
        self.literals = {
            item: _build_exact_match_pattern(texts[item].as_py(), n_words[item])
            for item in short_items
        }
        self.question_words = _tokenize_words(items["question"]).counts
        self.part_words = np.column_stack(
            [self.question_words, n_words - self.question_words]
        )
        shared_counts = np.column_stack(
            [items[f"{field}_sharers"].to_numpy() for field in _ITEM_FIELDS]
        )
        self.is_stock = (shared_counts >= rule.min_stock_items) & self.part_words.all(
            1, keepdims=True
        )
        self.is_stock &= self.part_words <= rule.max_stock_words
        entries = [
            (item, self.term_offsets[item] + start, length)
            for item in np.flatnonzero(n_words)
            for start, length in self._entries(item, n_words[item])
        ]
        self.entry_items, starts, lengths = np.array(entries, np.int64).reshape(-1, 3).T
        self.index = Bm25Index(terms[ranges(starts, lengths)], lengths)
        self.item_terms = np.searchsorted(self.index.terms, terms)

    def leaks(self, query: Query) -> list[list[tuple]]:
        """Return the verified leaks for each text in the query."""
        matched_terms = defaultdict(set)
        scores = defaultdict(float)
        for text_idx, terms in chain(self._passages(query), self._tiny_passages(query)):
            for entry, score in self.index.search(terms, self.rule.min_score):
                candidate = text_idx, self.entry_items.item(entry)
                matched_terms[candidate] |= terms
                scores[candidate] = max(scores[candidate], min(score, 1.0))
        leaks = [[] for _ in range(len(query.texts))]
        for (text_idx, item), terms in matched_terms.items():
            if item in self.literals:
                overlaps = self._verify_literally(
                    item, query.texts[text_idx].as_py() or ""
                )
            else:
                overlaps = self._verify(item, terms)
            if overlaps:
                leaks[text_idx].append(
                    (self.item_ids[item], scores[text_idx, item], *overlaps)
                )
        return leaks

    def _entries(self, item: int, n_words: int) -> Iterator[tuple[int, int]]:
        field_spans = compress(
            pairwise([0, self.question_words[item], n_words]), ~self.is_stock[item]
        )
        min_words = max(self.rule.min_words, TERM_WORDS)
        long_spans = [
            (start, end) for start, end in field_spans if end - start >= min_words
        ]
        for start, end in sorted({(0, n_words), *long_spans}):
            n_terms = max(end - start - TERM_WORDS + 1, 1)
            boundaries = np.linspace(0, n_terms, -(-n_terms // ENTRY_TERMS) + 1).astype(
                int
            )
            yield from zip(start + boundaries[:-1], np.diff(boundaries))

    def _passages(self, query: Query) -> Iterator[tuple[int, set[int]]]:
        """Yield the text index and indexed terms of each passage where WAND would find a pivot.

        Nearly all searches exit immediately because the sum of their terms' maximum weights is
        below the threshold. That upper-bound check is vectorized here across all passages.
        """
        offsets, (positions, terms) = query.offsets, self.index.find_terms(query.terms)
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        # A block is half a passage. An empty block between texts keeps passages from spanning two.
        block_offsets = lengths_to_offsets(np.diff(offsets) // ENTRY_TERMS + 2)
        block_ids = (
            block_offsets[text_indices]
            + (positions - offsets[text_indices]) // ENTRY_TERMS
        )
        bounds = np.bincount(
            block_ids, self.index.term_maxima[terms], block_offsets[-1]
        )
        has_pivot = (bounds[:-1] > 0) & (
            bounds[:-1] + bounds[1:] >= self.rule.min_score - ROUNDING_TOLERANCE
        )
        for start, end in np.searchsorted(
            block_ids, np.flatnonzero(has_pivot)[:, None] + [0, 2]
        ):
            yield text_indices.item(start), set(terms[start:end].tolist())

    def _tiny_passages(self, query: Query) -> Iterator[tuple[int, set[int]]]:
        """Look up padded unigrams and bigrams, since items that short are indexed as one padded term."""
        if not self.literals:
            return
        word_hashes = query.words.hashes()
        for unpadded in (
            word_hashes * GOLDEN_GAMMA,
            word_hashes[:-1] * GOLDEN_GAMMA + word_hashes[1:],
        ):
            positions, terms = self.index.find_terms(mix64(unpadded * GOLDEN_GAMMA))
            text_indices = (
                np.searchsorted(query.words.offsets, positions, side="right") - 1
            )
            yield from (
                (text_idx, {term})
                for text_idx, term in set(zip(text_indices.tolist(), terms.tolist()))
            )

    def _verify_literally(
        self, item: int, text: str
    ) -> tuple[float | None, float | None] | None:
        if not re.search(self.literals[item], text):
            return None
        return tuple(1.0 if n_words else None for n_words in self.part_words[item])

    def _verify(
        self, item: int, matched_terms: set[int]
    ) -> tuple[float | None, float | None] | None:
        """Return the question and answer overlap ratios, or None if the match is not a leak."""
        terms = self.item_terms[
            self.term_offsets[item] : self.term_offsets[item + 1]
        ].tolist()
        coverage_mask = (
            np.convolve([term in matched_terms for term in terms], np.ones(TERM_WORDS))
            > 0
        )
        field_masks = (
            coverage_mask[: self.question_words[item]],
            coverage_mask[self.question_words[item] :],
        )
        required_masks = compress(reversed(field_masks), self.is_stock[item])
        if any(mask.mean() < self.rule.min_overlap for mask in required_masks):
            return None
        min_words = min(self.rule.min_words, len(coverage_mask))
        for mask in (coverage_mask, *field_masks):
            if np.count_nonzero(mask) >= max(
                min_words, self.rule.min_overlap * len(mask)
            ):
                return tuple(mask.mean() if len(mask) else None for mask in field_masks)
        return None


def _build_exact_match_pattern(item: str, n_words: int) -> str:
    """Build a regex that matches a short item verbatim, allowing any whitespace between words."""
    pattern = r"\s*".join(map(re.escape, item.split()))
    if n_words > 1 and re.search(r"[^\w\s]", item):
        return rf"(?<!\w){pattern}(?!\w)"
    return rf"(?m)^[^\S\n]*{pattern}[^\S\n]*$"


def _tokenize_words(texts: pa.Array) -> Words:
    normalized = normalize_unicode(texts)
    # Characters in unspaced scripts take at least three UTF-8 bytes, so their lead byte is >= 0xE0.
    if to_utf8_buffer(normalized)[0].max(initial=0) >= 0xE0:
        script_classes = "".join(rf"\p{{{script}}}" for script in UNSPACED_SCRIPTS)
        normalized = pc.replace_substring_regex(
            normalized, f"[{script_classes}]", r" \0 "
        )
    return split_words(normalized, PUNCTUATION_TRANSLATION)
