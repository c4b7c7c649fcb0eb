"""Audit how term distributions differ between the sources of a corpus, per language.

A *group* is a (language, source) pair. For each group, and each language overall, every vocabulary
term has a smoothed frequency in parts per billion, ``1 + floor(SCALE * (count + 1) / (N + V))``,
where ``N`` is that group's or language's total count of vocabulary terms and ``V`` is the
vocabulary size. A term contributes ``floor((p - q)**2 / q)`` to the chi-square divergence of the
group's frequency ``p`` from a reference frequency ``q``. All arithmetic uses integers, so results
do not depend on summation order.

Text is never shuffled: tasks count terms locally and shuffle only the counts. Source pairs are
never joined term by term; see :mod:`spanlab.llm.level_products`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, lit, row_number

from spanlab.execution import materialize, estimate_task_count, temporary_tables
from spanlab.llm.arrays import lengths_to_offsets, get_segment_indices, run_start_mask
from spanlab.llm.frames import prepare_for_udf, slice_batches
from spanlab.llm.level_products import chi_square_term, sum_chi_square_terms
from spanlab.llm.words import NON_LETTER_TRANSLATION, SPACE, split_words
from spanlab.operators.joins import lookup_join

SCALE = 10**9
# A task merges its buffered counts at this many rows, and flushes if at least half as many remain.
HELD_COUNTS = 2**20
# Bytes of stored input whose counts are merged by a single task.
TASK_BYTES = 2**25
# Sources are hashed into panels. A block product covers two panels and about BLOCK_CELLS counts.
PANEL_SOURCES = 128
BLOCK_CELLS = 2**18

_GROUP_COLUMNS = ["lang", "source"]
_COUNT_SCHEMA = "lang string, source string, term string, n long, n_docs long"
_PAIR_SCHEMA = (
    "lang string, source string, item string, value long, n_priced long, absent long"
)


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Rank each source's divergence from other sources and its most overrepresented terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. ``part`` is one of:

    - ``pair``: the items are the language's other sources, and the value is the chi-square
      divergence from that source, summed over the vocabulary.
    - ``term``: the items are the top ``top_terms`` terms that occur in the group and are more
      frequent there than in its language. The value is the term's contribution to the divergence
      from the language.

    Ranks start at 1 within each group and part, ordered by descending value and then by item.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the terms that occur in at least ``min_documents`` of its rows, counting
    duplicates. A null text, language or source is treated as empty, and texts are never truncated.
    A group with no terms still has ``pair`` rows, with value 0 if the vocabulary is empty. Empty
    input gives an empty result. Other columns are ignored, regardless of their names.
    """
    docs = docs.selectExpr(
        *(f"coalesce(string({c}), '') AS {c}" for c in (*_GROUP_COLUMNS, "text"))
    )
    with temporary_tables(docs.sparkSession) as persist:
        counts = materialize(count_frequent_terms(docs, min_documents))
        group_stats = materialize(_compute_group_stats(docs, counts))
        counts = lookup_join(
            counts, group_stats, *_GROUP_COLUMNS, count="n_cells"
        ).selectExpr(
            "*",
            f"{_smoothed_frequency_sql('n', 'group_total')} AS p",
            f"{_smoothed_frequency_sql('lang_n', 'lang_total')} AS q",
        )
        overrepresented = counts.filter("p > q").selectExpr(
            *_GROUP_COLUMNS, "term AS item", "(p - q) * (p - q) div q AS value"
        )
        pairs = _rank_items(_compute_pair_divergences(counts, group_stats), "pair")
        return persist(
            pairs.union(
                _rank_items(overrepresented, "term").filter(col("rank") <= top_terms)
            )
        )


def count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` per group containing it (``n``) and language (``lang_n``).

    ``is_first`` marks one row per language and term. The three input columns must not be null.
    """
    term_window = Window.partitionBy("lang", "term")
    return (
        prepare_for_udf(docs)
        .mapInArrow(_count_terms, _COUNT_SCHEMA)
        .repartition(estimate_task_count(docs, TASK_BYTES), "lang", "term")
        .groupBy(*_GROUP_COLUMNS, "term")
        .agg(expr("sum(n) AS n"), expr("sum(n_docs) AS n_docs"))
        .select(
            *_GROUP_COLUMNS,
            "term",
            "n",
            F.sum("n").over(term_window).alias("lang_n"),
            F.sum("n_docs").over(term_window).alias("lang_docs"),
            (F.min("source").over(term_window) == col("source")).alias("is_first"),
        )
        .filter(col("lang_docs") >= min_documents)
        .drop("lang_docs")
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_batches(batches):
        buffer.append(_count_slice_terms(batch))
        if sum(map(len, buffer)) >= HELD_COUNTS:
            buffer = [_merge_counts(buffer)]
            if 2 * len(buffer[0]) >= HELD_COUNTS:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _count_slice_terms(docs: pa.RecordBatch) -> pa.Table:
    docs = docs.sort_by([(name, "ascending") for name in _GROUP_COLUMNS])
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy() for name in _GROUP_COLUMNS
    )
    group_ids = np.cumsum(run_start_mask(langs) | run_start_mask(sources))
    words = split_words(docs["text"], NON_LETTER_TRANSLATION)
    data = words.data[words.data != SPACE]
    offsets = lengths_to_offsets(words.ends - words.starts)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    terms = pa.LargeStringArray.from_buffers(
        len(words.starts), *buffers
    ).dictionary_encode()

    keys = np.sort(
        terms.indices.to_numpy().astype(np.int64) << 32
        | get_segment_indices(words.counts)
    )
    key_starts = np.flatnonzero(run_start_mask(keys))
    term_ids = keys[key_starts] >> 32
    doc_idx = keys[key_starts] & 0xFFFFFFFF
    group_starts = np.flatnonzero(
        run_start_mask(term_ids) | run_start_mask(group_ids[doc_idx])
    )
    counts = {
        "term": terms.dictionary.take(term_ids[group_starts]).cast(pa.string()),
        "n": np.diff(key_starts[group_starts], append=len(keys)),
        "n_docs": np.diff(group_starts, append=len(key_starts)),
    }
    return pa.table(
        {name: docs[name].take(doc_idx[group_starts]) for name in _GROUP_COLUMNS}
        | counts
    )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    grouped = pa.concat_tables(counts).group_by(
        [*_GROUP_COLUMNS, "term"], use_threads=False
    )
    sums = grouped.aggregate([("n", "sum"), ("n_docs", "sum")])
    return sums.rename_columns({"n_sum": "n", "n_docs_sum": "n_docs"})


def _compute_group_stats(docs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Return each group's totals, its language's totals, and its panel and block partitioning."""
    sums = term_counts.groupBy(*_GROUP_COLUMNS).agg(
        F.sum("n"), F.count("*"), count_if("is_first")
    )
    all_groups = (
        docs.select(*_GROUP_COLUMNS)
        .distinct()
        .selectExpr("*", "0L n", "0L cells", "0L terms")
    )
    lang_window = "OVER (PARTITION BY lang)"
    return (
        all_groups.union(sums)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            *map(expr, ("sum(n) group_total", "sum(cells) n_cells", "sum(terms) terms"))
        )
        .selectExpr(
            "* EXCEPT (terms)",
            f"sum(group_total) {lang_window} AS lang_total",
            f"sum(terms) {lang_window} AS n_terms",
            f"sum(n_cells) {lang_window} AS lang_cells",
            f"(count(*) {lang_window} - 1) div {PANEL_SOURCES} + 1 AS n_panels",
        )
        .selectExpr(
            "* EXCEPT (lang_cells)",
            "pmod(xxhash64(source), n_panels) AS panel",
            f"lang_cells div ({BLOCK_CELLS} * n_panels) + 1 AS n_blocks",
        )
    )


def _smoothed_frequency_sql(count: str, total: str) -> str:
    """Build SQL for a smoothed frequency. Decimals are slow, so use them only to avoid overflow."""
    long_sql = f"({count} + 1L) * {SCALE} div greatest({total} + n_terms, 1)"
    decimal_sql = f"cast({count} + 1L AS decimal(20, 0)) * {SCALE} div greatest({total} + n_terms, 1)"
    return f"1 + if({count} < {2**63 // SCALE - 1}, {long_sql}, {decimal_sql})"


def _compute_pair_divergences(
    term_counts: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Compute divergences per term block and panel pair, then add terms absent from both panels.

    Each block gets a null-term placeholder row per source, which registers the source and carries
    its smoothed frequency for unseen terms.
    """
    panel_cols = [*_GROUP_COLUMNS, "panel", "n_panels"]
    block_expr = "pmod(xxhash64(term), n_blocks) AS block"
    observed = term_counts.selectExpr(*panel_cols, "term", "lang_n", "p", block_expr)
    placeholders = group_stats.selectExpr(
        *panel_cols,
        "NULL",
        "NULL",
        _smoothed_frequency_sql("0", "group_total"),
        "explode(sequence(0, n_blocks - 1))",
    )
    block_keys = ["lang", "block", "low", "high"]
    pair_sums = (
        observed.union(placeholders)
        .selectExpr(
            "* EXCEPT (n_panels)", "explode(sequence(0, n_panels - 1)) AS other"
        )
        .selectExpr(
            "* EXCEPT (other)", "least(panel, other) low", "greatest(panel, other) high"
        )
        .repartition(estimate_task_count(term_counts, TASK_BYTES), *block_keys)
        .groupBy(*block_keys)
        .applyInArrow(_compute_block_divergence, _PAIR_SCHEMA)
        .groupBy(*_GROUP_COLUMNS, "item")
        .agg(
            *map(
                expr,
                ("sum(value) value", "sum(n_priced) n_priced", "max(absent) absent"),
            )
        )
    )
    return lookup_join(
        pair_sums, group_stats.select(*_GROUP_COLUMNS, "n_terms"), *_GROUP_COLUMNS
    ).selectExpr(
        *_GROUP_COLUMNS, "item", "value + (n_terms - n_priced) * absent AS value"
    )


def _compute_block_divergence(rows: pa.Table) -> pa.Table:
    """Compute one block's contribution to the divergence of each source pair.

    ``value`` sums over the block's terms. ``absent`` is the contribution of a single term that
    occurs in neither source.
    """
    has_term = pc.is_valid(rows["term"])
    sources = rows.filter(pc.invert(has_term))
    term_rows = rows.select(["source", "term", "lang_n", "p"]).filter(has_term)
    term_ids = term_rows["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    source_ids = pc.index_in(term_rows["source"], sources["source"]).to_numpy()
    freq_order = np.lexsort((term_ids, term_rows["lang_n"].to_numpy()))
    is_new = run_start_mask(term_ids[freq_order])
    unseen_freqs = sources["p"].to_numpy()
    freqs = term_rows["p"].to_numpy()[freq_order]
    sums = sum_chi_square_terms(
        np.cumsum(is_new) - 1, source_ids[freq_order], freqs, unseen_freqs
    )

    is_same_panel = rows["low"][0] == rows["high"][0]
    sides = np.arange(len(sources)) if is_same_panel else sources["panel"].to_numpy()
    left_idx, right_idx = np.nonzero(sides[:, None] != sides)
    pairs = {
        "item": sources["source"].take(right_idx),
        "value": sums[left_idx, right_idx],
        "n_priced": np.full(len(left_idx), is_new.sum()),
        "absent": chi_square_term(unseen_freqs[left_idx], unseen_freqs[right_idx]),
    }
    return pa.table(
        {name: sources[name].take(left_idx) for name in _GROUP_COLUMNS} | pairs
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_COLUMNS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
