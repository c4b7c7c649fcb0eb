"""Test the source divergence audit against a term-by-term reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlab.execution import create_local_df
from spanlab.llm import divergence, level_products, queries
from spanlab.llm.divergence import audit_sources
from spanlab.llm.level_products import sum_chi_square_terms
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, spark_settings


def reference_audit(
    rows: list[tuple], min_documents: int = 3, top_terms: int = 200
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def get_smoothed_freqs(
        term_counts: Counter, vocabulary: list[bytes]
    ) -> dict[bytes, int]:
        total = sum(term_counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + 10**9 * (term_counts[term] + 1) // total for term in vocabulary
        }

    def rank_by_score(scores: dict[str, int]) -> list[tuple]:
        sorted_items = sorted(
            scores.items(), key=lambda item: (-item[1], item[0].encode())
        )
        return [(*item, rank) for rank, item in enumerate(sorted_items, 1)]

    result = []
    for lang, sources in counts.items():
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        lang_freqs = get_smoothed_freqs(sum(sources.values(), Counter()), vocabulary)
        source_freqs = {
            source: get_smoothed_freqs(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_freqs.items():
            other_freqs = {
                other: q for other, q in source_freqs.items() if other != source
            }
            divergences = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocabulary)
                for o, q in other_freqs.items()
            }
            overrepresented = (
                t for t in vocabulary if sources[source][t] and p[t] > lang_freqs[t]
            )
            terms = {
                t.decode(): (p[t] - lang_freqs[t]) ** 2 // lang_freqs[t]
                for t in overrepresented
            }
            result += [
                (lang, source, "pair", *row) for row in rank_by_score(divergences)
            ]
            result += [
                (lang, source, "term", *row) for row in rank_by_score(terms)[:top_terms]
            ]
    return result


def make_multilingual_corpus(n_sources: int) -> list[tuple]:
    rng = random.Random(3)
    sources = ["hot"] * (n_sources // 2) + [f"source {n}" for n in range(n_sources)]
    langs = rng.choices(["en", "de"], k=300)
    return [
        (n, generate_text(rng, 60, lang), lang, rng.choice(sources))
        for n, lang in enumerate(langs)
    ]


@settings(max_examples=60, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(0, 90),
    st.sampled_from([2, 9, 10**7]),
    st.integers(0, 99),
)
def test_chi_square_matches_naive_sums_with_small_blocks_and_tiles(
    n_groups, n_terms, n_levels, seed
):
    rng = np.random.default_rng(seed)
    default_freqs = rng.integers(1, 4, n_groups)
    freqs = default_freqs + rng.integers(0, n_levels, (n_terms, n_groups))
    freqs = freqs[(freqs != default_freqs).any(axis=1)]
    terms, groups = np.nonzero(freqs != default_freqs)
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "BLOCK_TERMS": 32,
            "BLOCK_LEVELS": 5,
            "TILE_COLUMNS": 7,
        }.items():
            patch.setattr(level_products, name, value)
        sums = sum_chi_square_terms(terms, groups, freqs[terms, groups], default_freqs)
    p, q = freqs[:, :, None], freqs[:, None, :]
    assert (sums == ((p - q) ** 2 // q).sum(axis=0)).all()


def test_handles_edge_case_rows_groups_without_terms_and_ties(spark):
    rows = make_multilingual_corpus(4) + make_edge_case_documents()
    rows += [(1, "Été ÉTÉ été a_b 中文x1y \uffff \N{GRINNING FACE}", "xx", "web")] * 3
    rows += [
        (2, "123", "xx", source) for source in ("\uffff", "\N{GRINNING FACE}", None, "")
    ]
    rows += [(3, "other words", "xx", "books")] * 3
    rows += [(4, "too rare", "yy", "a"), (5, "too rare too", "yy", "b")]
    expected = reference_audit(rows)
    assert ("yy", "a", "pair", "b", 0, 1) in expected
    assert_same_rows(audit_sources(create_documents_df(spark, rows)), expected)
    assert audit_sources(create_documents_df(spark, [])).isEmpty()


def test_matches_reference_with_many_panels_blocks_and_partial_counts(
    spark, monkeypatch
):
    for name, value in {
        "PANEL_SOURCES": 5,
        "BLOCK_CELLS": 200,
        "HELD_COUNTS": 100,
    }.items():
        monkeypatch.setattr(divergence, name, value)
    rows = make_multilingual_corpus(17)
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        assert_same_rows(
            audit_sources(create_documents_df(spark, rows), 2, 7),
            reference_audit(rows, 2, 7),
        )


def test_smoothed_frequencies_are_exact_for_large_counts(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 10**15 + 1]
    counts_df = create_local_df(
        spark, [(n, 3 * n, 7) for n in counts], "n long, total long, n_terms long"
    )
    expected = [(1 + 10**9 * (n + 1) // (3 * n + 7),) for n in counts]
    assert_same_rows(
        counts_df.selectExpr(divergence._smoothed_frequency_sql("n", "total")), expected
    )


def test_query_matches_reference_sql(spark, medium):
    result_df = queries.source_divergences(spark, medium.folder)
    assert_matches_sql(
        result_df, queries.SOURCE_DIVERGENCES_SQL, medium.folder, "documents"
    )
