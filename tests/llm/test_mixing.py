"""Tests for source mixing: target sizes, epochs and weighted sampling of the final fractional epoch."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from spanlab.llm import queries
from spanlab.llm.frames import uniform_hash
from spanlab.llm.mixing import (
    MixConfig,
    measure,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import assert_same_rows


def reference_target_sizes(sizes: list[int], weights: list[int]) -> list[float]:
    capped = set()
    while True:
        budget = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        shares = [budget * weight / uncapped_weight for weight in weights]
        targets = [
            2 * size if i in capped else shares[i] for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


def assert_valid_mixture(plan_rows: list) -> None:
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = [sum(row.size for row in by_source[source]) for source in sources]
    weights = [weight for weight, _ in zip(cycle([5, 2, 1]), sources)]
    for source, size, target in zip(
        sources, sizes, reference_target_sizes(sizes, weights)
    ):
        rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        epochs = target / max(size, 1)
        assert {row.copies for row in rows} <= {np.floor(epochs), np.ceil(epochs)}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 9)), min_size=1))
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert compute_source_targets(sizes, weights, MixConfig()) == pytest.approx(
        reference_target_sizes(sizes, weights)
    )


def test_handles_skewed_source_and_edge_case_rows(spark):
    rng = random.Random(18)
    sources = ["hot"] * 5 + ["Z", "a", "é", "\N{GRINNING FACE}", "\uffee", None]
    rows = [
        (n, generate_text(rng, rng.randint(1, 900)), "en", rng.choice(sources))
        for n in range(900)
    ]
    rows += [*make_edge_case_documents(), (8000, None, None, "silent")]
    docs_df = create_documents_df(spark, rows)
    plan_rows = plan_mix(docs_df).collect()
    rows_with_size = [(*row, len(words_of(row[1]))) for row in rows]
    assert_same_rows([(*row[:4], row.size) for row in plan_rows], rows_with_size)
    assert_valid_mixture(plan_rows)

    mixed_df = mix_sources(create_documents_df(spark, rows[::-1]))
    assert mixed_df.schema == docs_df.schema
    expected = [(row.doc_id, "size") for row in plan_rows for _ in range(row.copies)]
    assert_same_rows(mixed_df.select("doc_id", "size"), expected)


def test_fractional_epoch_samples_rows_with_smallest_exponential_keys(spark):
    rows = [
        (n, "word " * (1 + n % 7), "en", "web" if n < 3000 else "unnamed")
        for n in range(3100)
    ]
    docs_df = create_documents_df(spark, rows).withColumn(
        "u", uniform_hash(5, "doc_id", "text")
    )
    quality = expr("array(1, 4, NULL, double('nan'))[int(doc_id % 4)]")
    config = MixConfig({"web": 1, "absent": 9}, budget=1.1, seed=5)
    plan_rows = plan_mix(docs_df, config, quality).collect()
    assert {row.copies for row in plan_rows if row.source == "unnamed"} == {0}

    web_rows = [row for row in plan_rows if row.source == "web"]
    web_rows.sort(key=lambda row: -np.log(row.u) / [1, 4, 1e-6, 1e-6][row.doc_id % 4])
    cumulative_sizes = web_rows[0].source_size + np.cumsum(
        [0, *(row.size for row in web_rows)]
    )
    n_sampled = np.abs(cumulative_sizes - web_rows[0].target).argmin()
    assert [row.copies for row in web_rows] == [2] * n_sampled + [1] * (
        len(web_rows) - n_sampled
    )
    sample_counts = Counter(row.doc_id % 4 for row in web_rows[:n_sampled])
    assert (
        sample_counts[1] > 2.5 * sample_counts[0]
        and sample_counts[2] == sample_counts[3] == 0
    )


def test_prose_scores_higher_than_low_quality_text():
    # The low-quality texts are synthetic.
    texts = ["Plain words here", "here here here here", "a$$$ b###", None]
    sizes, quality_scores = measure(pa.array(texts))
    assert sizes.tolist() == [3, 4, 2, 0] and quality_scores.tolist() == [
        1,
        0.25,
        0.25,
        0,
    ]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(create_documents_df(spark, [])).collect() == []


def test_source_mix_query_returns_valid_mixture(spark, medium):
    plan_rows = queries.source_mix(spark, medium.folder).collect()
    expected_sizes = [
        (doc["doc_id"], len(words_of(doc["text"]))) for doc in medium["documents"]
    ]
    assert_same_rows([row[:2] for row in plan_rows], expected_sizes)
    assert_valid_mixture(plan_rows)
