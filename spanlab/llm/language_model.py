"""Score documents with a corpus n-gram language model, evaluated as a weighted backoff automaton.

N-grams are not pruned, so the model is as large as the corpus and always stays distributed:

1. Documents are tokenized once and materialized as blocks of bounded size.
2. Each block sends the n-gram counts of its training documents and receives the global counts of
   all its n-grams.
3. Each block builds the part of the automaton reachable from its documents and scores them.

Smoothing uses a hierarchical Dirichlet prior (MacKay and Peto, 1995): for a context ``h`` that
backs off to ``g``, ``P(w | h) = (c(hw) + m * P(w | g)) / (c(h) + m)``. The prior mass ``m`` grows
with ``c(h)``, as does the number of words that follow a context. Each context length has its own
growth rate.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from spanlab.execution import materialize, get_default_task_count, temporary_tables
from spanlab.llm.arrays import (
    ByteShuffleCodec,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    segment_sums,
)
from spanlab.llm.frames import (
    prepare_for_udf,
    batch_by_size,
    select_id_and_text,
    slice_batches,
)
from spanlab.llm.key_counts import (
    FAN_OUT,
    REQUEST_SCHEMA,
    compute_responses,
    read_responses,
    build_requests,
)
from spanlab.llm.words import hash_ngrams, split_words

BLOCK_TOKENS = 2**20
RANGES_PER_BLOCK = 2
# Unigrams are keyed by a 64-bit hash and longer n-grams by a 56-bit hash. With 10**12 n-grams,
# one in 70,000 collides with another and shares its count.
NGRAM_MASK = np.uint64(2**64 - 2**8)
# Additive smoothing for every word and for a single out-of-vocabulary token.
WORD_PSEUDO_COUNT = 0.5
LANE_TOKENS = 128
# In every block, word id 0 is the end token. It is also the next document's initial context.
END, ROOT = 0, 0

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>, words binary, tokens binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double"


class Smoothing(NamedTuple):
    """Smoothing parameters: a context seen ``c`` times has prior mass ``scale * c ** growth``."""

    scale: float
    growth: float

    def mass(self, counts: np.ndarray) -> np.ndarray:
        return self.scale * np.maximum(counts, 1) ** self.growth


# For contexts of one word and of two or more. Fitted on a split of the sample's training data.
SMOOTHING = (Smoothing(24.0, 0.7), Smoothing(0.85, 1.0))


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    smoothing: Sequence[Smoothing] = SMOOTHING,
) -> DataFrame:
    """Train on the rows where ``training`` is true (all by default) and score every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Returns one
    row per input row with ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, and the log10 probability under the unigram model (``base_score``)
    and the n-gram model of the given ``order`` (``score``). ``smoothing`` has one entry per context
    length, starting at one word; the last entry also applies to all longer contexts.

    Null or blank text yields only the end token, and a null ``training`` is treated as false. Ids
    are passed through and may be null; duplicate rows are each counted and scored. With no training
    rows, every token is out of vocabulary and both scores are 0. Text is never truncated. Empty
    input returns no rows, and other columns are ignored.
    """
    if order < 1:
        raise ValueError(f"order must be positive, got {order}")
    if not smoothing or min(entry.scale for entry in smoothing) <= 0:
        raise ValueError(
            f"smoothing needs entries with a positive scale, got {smoothing}"
        )
    spark = docs.sparkSession
    is_training = lit(True) if training is None else coalesce(training, lit(False))
    texts = prepare_for_udf(select_id_and_text(docs, is_training.alias("training")))
    with temporary_tables(spark) as persist:
        blocks = texts.mapInArrow(_tokenize, _BLOCK_SCHEMA)
        blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))
        n_blocks = blocks.count()
        counts_by_order = [
            _count_corpus_ngrams(blocks, n_blocks, n) for n in range(1, order + 1)
        ]
        totals = counts_by_order[0].agg(F.sum("total"), F.sum("n_counted")).first()
        n_train_tokens, vocab_size = (total or 0 for total in totals)
        unigram_total = n_train_tokens + WORD_PSEUDO_COUNT * (vocab_size + 1)

        def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(block, responses, order, unigram_total, smoothing)

        counts = reduce(DataFrame.union, counts_by_order).select(
            "block", "n", "range", "counts"
        )
        cogrouped = blocks.groupBy("block").cogroup(counts.groupBy("block"))
        scores = persist(cogrouped.applyInArrow(score_group, _SCORE_SCHEMA))
    return scores.withColumn("train_tokens", lit(n_train_tokens).cast("long"))


def _count_corpus_ngrams(blocks: DataFrame, n_blocks: int, n: int) -> DataFrame:
    n_ranges = min(
        max(RANGES_PER_BLOCK * n_blocks, get_default_task_count(blocks.sparkSession)),
        FAN_OUT,
    )
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_build_count_requests, n, n_ranges), REQUEST_SCHEMA
    )
    return compute_responses(requests, n_blocks, n_ranges).withColumn("n", lit(n))


class _TokenBlock:
    """Documents concatenated into one sequence of word ids, prefixed with a sentinel end token."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.training = row["training"][0].values.to_numpy(zero_copy_only=False)
        self.words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self.tokens = (
            ByteShuffleCodec().unpack(row["tokens"][0].as_py()).astype(np.int32)
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and end position of each n-gram that does not span documents."""
        n_skipped = max(n - 2, 0)
        starts = lengths_to_offsets(self.lengths)[:-1] + 1 + n_skipped
        ends = ranges(starts, np.maximum(self.lengths - n_skipped, 0)).astype(np.int32)
        keys = hash_ngrams(self.words[self.tokens], n)[ends - (n - 1)]
        return keys if n == 1 else keys & NGRAM_MASK, ends


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_words(batch: pa.RecordBatch) -> tuple:
        words = split_words(batch["text"])
        hashes = np.insert(words.hashes(), words.offsets[1:], END)
        return (
            hashes,
            words.counts + 1,
            batch["doc_id"].to_pylist(),
            batch["training"].to_pylist(),
        )

    for chunks in batch_by_size(
        map(hash_words, slice_batches(batches)),
        lambda chunk: len(chunk[0]),
        BLOCK_TOKENS,
    ):
        hashes, lengths, doc_ids, training = zip(*chunks)
        encoded = pc.dictionary_encode(
            np.concatenate([np.full(1, END, np.uint64), *hashes])
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.array([sum(doc_ids, [])], pa.list_(pa.int64())),
                "training": [sum(training, [])],
                "lengths": [np.concatenate(lengths)],
                "words": [encoded.dictionary.to_numpy().tobytes()],
                "tokens": [ByteShuffleCodec().pack(encoded.indices.to_numpy())],
            }
        )


def _build_count_requests(
    n: int, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        block = _TokenBlock(row)
        keys, ends = block.ngrams(n)
        is_training = np.repeat(block.training, block.lengths)[ends - 1]
        train_keys, train_counts = np.unique(keys[is_training], return_counts=True)
        keys.sort()
        keys = keys[run_start_mask(keys)]
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, train_keys)] = train_counts
        if requests := build_requests(row["block"][0].as_py(), keys, counts, n_ranges):
            yield pa.RecordBatch.from_pylist(requests)


class BackoffAutomaton(NamedTuple):
    """Automaton over contexts: arcs consume a word, and failure arcs drop the oldest context word.

    Arcs are indexed by label, ``state * n_words + word``. The root has an arc for every word, so
    backoff always terminates. Weights are log10 probabilities.
    """

    order: int
    n_words: int
    labels: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word, in place, and return the accumulated arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.labels.get_indexer(
                states[pending] * self.n_words + words[pending]
            )
            has_arc = arcs >= 0
            matched = pending[has_arc]
            arcs = arcs[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The sequence is split into lanes for vectorization. Each lane first consumes the preceding
        ``order - 1`` tokens as a warm-up, which brings it to the previous lane's final state.
        """
        n_warmup = self.order - 1
        n_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.full(n_warmup + n_lanes * LANE_TOKENS, END, tokens.dtype)
        padded[n_warmup : n_warmup + len(tokens)] = tokens
        states = np.full(n_lanes, ROOT, np.int64)
        step_weights = [
            self.step(states, padded[position::LANE_TOKENS][:n_lanes])
            for position in range(n_warmup + LANE_TOKENS)
        ]
        return np.stack(step_weights[n_warmup:], axis=1).reshape(-1)[: len(tokens)]


def _rank_ngrams(block: _TokenBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense-rank n-grams by key; return the ranks by end position and one end position per rank."""
    keys, ends = block.ngrams(n)
    sort_indices = np.argsort(keys)
    is_first = run_start_mask(keys[sort_indices])
    ends = ends[sort_indices]
    ranks = np.zeros(len(block.tokens), np.int32)
    ranks[ends] = np.cumsum(is_first, dtype=np.int32) - 1
    ranks[0] = ranks[-1]
    return ranks, ends[is_first]


def _build_automaton(
    block: _TokenBlock,
    counts: list[np.ndarray],
    unigram_total: float,
    smoothing: Sequence[Smoothing],
) -> BackoffAutomaton:
    """Build the automaton for a block's n-grams from their global counts, given in key order."""
    order, n_words = len(counts), len(block.words)
    # The n-gram of rank r maps to state state_offsets[n - 1] + r, except at the highest order.
    state_offsets = 1 + lengths_to_offsets(
        [len(order_counts) for order_counts in counts]
    )
    labels, targets, weights = [], [], []
    failure_targets = [[ROOT]]
    failure_weights = [[0.0]]
    lower_order_ranks = probability = target = prior_mass = None
    for n, count in enumerate(counts, start=1):
        ranks, ends = _rank_ngrams(block, n)
        word = block.tokens[ends]
        if n == 1:
            source = backoff = np.full(len(count), ROOT, np.int64)
            probability = (count + WORD_PSEUDO_COUNT) / unigram_total
            has_arc = np.ones(len(count), bool)
            is_state = count > 0
        else:
            context = lower_order_ranks[ends - 1]
            suffix = lower_order_ranks[ends]
            source = state_offsets[n - 2] + context
            backoff = target[suffix]
            probability = count + prior_mass[context] * probability[suffix]
            probability /= (counts[n - 2] + prior_mass)[context]
            has_arc = count > 0
            is_state = (count > 0) & (word != END)
        target, lower_order_ranks = backoff, ranks
        if n < order:
            target = np.where(
                is_state, state_offsets[n - 1] + np.arange(len(count)), backoff
            )
            failure_targets.append(backoff)
            prior_mass = smoothing[:n][-1].mass(count)
            failure_weights.append(-np.log10(1 + count / prior_mass))
        labels.append((source * n_words + word)[has_arc])
        targets.append(target[has_arc].astype(np.int32))
        weights.append(np.log10(probability[has_arc]))
    arcs = map(np.concatenate, (targets, weights, failure_targets, failure_weights))
    return BackoffAutomaton(order, n_words, pd.Index(np.concatenate(labels)), *arcs)


def _score_block(
    row: pa.Table,
    responses: pa.Table,
    order: int,
    unigram_total: float,
    smoothing: Sequence[Smoothing],
) -> pa.Table:
    block = _TokenBlock(row)
    counts = [
        read_responses(responses.filter(pc.equal(responses["n"], n + 1)))
        for n in range(order)
    ]
    log_probs = _build_automaton(block, counts, unigram_total, smoothing).walk(
        block.tokens
    )[1:]
    word_counts = np.empty(len(block.words), np.int64)
    word_counts[np.argsort(hash_ngrams(block.words, 1))] = counts[0]
    unigram_log_probs = np.log10((word_counts + WORD_PSEUDO_COUNT) / unigram_total)
    tokens = block.tokens[1:]
    offsets = lengths_to_offsets(block.lengths)
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": segment_sums((word_counts > 0)[tokens], offsets),
            "base_score": segment_sums(unigram_log_probs[tokens], offsets),
            "score": segment_sums(log_probs, offsets),
        }
    )
