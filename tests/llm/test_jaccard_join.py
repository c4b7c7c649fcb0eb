"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spanlab.execution import create_local_df
from spanlab.llm import jaccard_join, queries, shared_keys
from spanlab.llm.components import connected_components
from spanlab.llm.jaccard_join import count_links, find_near_duplicates
from spanlab.llm.partenum import BAND_MASK, PartEnum
from spanlab.llm.shingles import Shingler
from tests.llm.corpora import (
    assert_matches_sql,
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    words_of,
)
from tests.support import LARGE_TABLE_SETTINGS, assert_same_rows, spark_settings


def get_shingles(text: str | None, n: int = 5) -> set:
    words = words_of(text)
    return {
        tuple(words[k : k + n]) for k in range(max(len(words) - n, 0) + bool(words))
    }


def make_templated_texts(n_texts: int) -> list[str]:
    """Generate 160-word texts where every tenth word is one of four choices. Few are near-duplicates."""
    rng = random.Random(10)
    choices = ["first", "second", "third", "fourth"]
    template = " ".join(f"word{n}" if n % 10 != 5 else "{}" for n in range(160))
    return [template.format(*rng.choices(choices, k=16)) for _ in range(n_texts)]


def reference_connected_components(nodes, links) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in links:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def assert_matches_brute_force(
    spark, rows: list[tuple], threshold_pct=80, n=5, all_links=False
) -> list:
    doc_shingles = [(row[0], get_shingles(row[1], n)) for row in rows]
    shingles_by_id = {
        doc_id: shingles
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    }
    similar_pairs = {}
    for left, right in combinations(sorted(shingles_by_id), 2):
        overlap = len(shingles_by_id[left] & shingles_by_id[right])
        if 100 * overlap >= threshold_pct * (
            union := len(shingles_by_id[left]) + len(shingles_by_id[right]) - overlap
        ):
            similar_pairs[left, right] = overlap / union
    components = reference_connected_components(
        [doc_id for doc_id, _ in doc_shingles], similar_pairs
    )

    result = find_near_duplicates(
        create_documents_df(spark, rows), threshold_pct / 100, n, all_links
    )
    expected = [
        (doc_id, len(shingles), components[doc_id]) for doc_id, shingles in doc_shingles
    ]
    assert_same_rows(result.members.drop("representative_id"), expected)
    links = result.links.collect()
    assert all(similar_pairs[left, right] == jaccard for left, right, jaccard in links)
    if all_links:
        representative_ids = {row.representative_id for row in result.members.collect()}
        assert len(links) == sum(
            set(pair) <= representative_ids for pair in similar_pairs
        )
    return links


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([50, 80, 95, 100]),
    st.sampled_from([(3, 1), (1, 0), (5, 2)]),
    st.floats(0, 1),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_minimum_signatures(
    overlap, threshold_pct, scheme_args, split, seed
):
    scheme = PartEnum(threshold_pct / 100, *scheme_args)
    union = int(overlap / Fraction(threshold_pct, 100))
    features = np.random.default_rng(seed).integers(2**64, size=union, dtype=np.uint64)
    n_left = overlap + int(split * (union - overlap))
    sets = features[:n_left], features[n_left - overlap :]
    left_keys, right_keys = (
        set(scheme.sign(subset, np.array([0, len(subset)]))[0].tolist())
        for subset in sets
    )
    band = np.searchsorted(scheme.band_tops, min(map(len, sets)))
    assert (
        sum(key & BAND_MASK == band for key in left_keys & right_keys)
        >= scheme.min_shared[band]
        >= 1
    )


def test_finds_shared_and_rare_keys_across_multiple_shuffles(spark, monkeypatch):
    for name, value in {"FAN_OUT": 3, "RANGE_KEYS": 100, "LOAD_KEYS": 200}.items():
        monkeypatch.setattr(shared_keys, name, value)
    rng = random.Random(4)
    rows = [(n, generate_text(rng, 20)) for n in range(200)]
    postings = [(doc_id, word) for doc_id, text in rows for word in set(words_of(text))]
    doc_freq = Counter(word for _, word in postings)
    docs_df = create_documents_df(spark, rows).select("doc_id", "text").repartition(9)
    args = docs_df, Shingler(PartEnum(0.8), 1).shingles, len(postings)
    shared_counts_df = (
        shared_keys.find_shared_keys(*args).distinct().groupBy("doc_id").count()
    )
    assert_same_rows(
        shared_counts_df,
        Counter(doc_id for doc_id, word in postings if doc_freq[word] > 1).items(),
    )
    for max_doc_freq in (1, 3):
        rare_words = (word for word, count in doc_freq.items() if count <= max_doc_freq)
        expected = Counter(
            tuple(doc_id for doc_id, term in postings if term == word)
            for word in rare_words
        )
        assert_same_rows(
            shared_keys.find_rare_keys(*args, max_doc_freq), expected.items()
        )


def test_connected_components_of_path_star_self_loop_and_isolated_edge(spark):
    path = random.Random(5).sample(range(1000), 40)
    links = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(4900, 5100)),
        (-1, -1),
        (-2, -3),
    ]
    components = reference_connected_components(
        {node for link in links for node in link}, links
    )
    result_df = connected_components(
        create_local_df(spark, links * 2, "a long, b long")
    )
    assert_same_rows(
        result_df, [pair for pair in components.items() if pair[0] != pair[1]]
    )


def test_matches_brute_force_on_near_duplicates_borderline_pairs_and_edge_cases(spark):
    rng, texts = random.Random(6), []
    for n_words in (6, 14, 30, 47, 60, 100, 180, 400, 1500):
        text = generate_text(rng, n_words)
        texts += [text, text.upper(), text.replace(" ", "\n ")]
        texts += [
            apply_random_edits(rng, text, 1 + n_words * k // 120) for k in range(5)
        ]
        texts += [
            " ".join(text.split()[: n_words * k // 100]) for k in (70, 79, 81, 83, 90)
        ]
    vocabulary = [f"w{n}" for n in range(400)]
    texts += [" ".join(vocabulary[:n]) for n in (84, 104, 130, 160)]
    texts += [
        " ".join(vocabulary[start : start + 100]) for start in range(200, 300, 10)
    ]
    texts += ["a b", "A  b", "a b c", "b a", "a b a b a b a b", "b a b a b a"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_documents()]
    assert_matches_brute_force(
        spark, [*rows, (8000, apply_random_edits(rng, rows[-1][1], 50))]
    )


@pytest.mark.parametrize("every_link", [False, True])
def test_splitting_candidate_groups_into_many_cells_preserves_links(
    spark, monkeypatch, every_link
):
    monkeypatch.setattr(jaccard_join, "CELL_DOCUMENTS", 8)
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(18)]
    rows = [
        (n, " ".join(rng.sample(vocabulary, rng.randint(6, 10)))) for n in range(110)
    ]
    rows += [(1000 + n, f"{rows[n][1]} own{n} more{n} again{n}") for n in range(20)]
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        assert len(assert_matches_brute_force(spark, rows, 75, 1, every_link)) > 10


def test_large_cluster_is_not_expanded_into_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_DOCUMENTS", 64)
    rng = random.Random(8)
    text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 70)
    texts = [apply_random_edits(rng, text, rng.randint(0, 4)) for _ in range(300)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(5, 80))}" for _ in range(600)
    ]
    assert len(assert_matches_brute_force(spark, list(enumerate(texts)))) < 5 * len(
        texts
    )


@pytest.mark.parametrize("rare_holders", [1, 64], ids=["by turns", "by rare shingles"])
def test_large_candidate_group_prunes_comparisons_and_keeps_single_matches(
    spark, monkeypatch, rare_holders
):
    """All texts share a candidate group. Peripheral texts match 1/12 of the core; outliers match one text."""
    rng = random.Random(9)
    common_words = [f"w{n}" for n in range(36)]

    def append_unique_words(words: list[str], n_unique: int) -> str:
        return " ".join(
            words + [f"own{rng.randrange(10**12)}" for _ in range(n_unique)]
        )

    core = [append_unique_words(rng.sample(common_words, 35), 1) for _ in range(400)]
    peripheral = [
        append_unique_words(rng.sample(common_words, 33), 5) for _ in range(200)
    ]
    outliers = [append_unique_words(text.split(), 9) for text in core[::40]]
    row_counts = []
    original_paired_cells = jaccard_join._paired_cells

    def build_single_candidate_group(docs_df, classes_df, shingler):
        return classes_df.selectExpr(
            "0L host", "doc_id", "n_shingles", "0L first_id", "77L n_cells"
        )

    def paired_cells_spy(members_df):
        unpruned_df = original_paired_cells(members_df.withColumn("first_met", lit(0)))
        n_outliers = members_df.filter("doc_id >= 600").count()
        row_counts.append(
            (original_paired_cells(members_df).count(), unpruned_df.count(), n_outliers)
        )
        return original_paired_cells(members_df)

    monkeypatch.setattr(jaccard_join, "CELL_DOCUMENTS", 8)
    monkeypatch.setattr(jaccard_join, "RARE_HOLDERS", rare_holders)
    monkeypatch.setattr(jaccard_join, "_neighbourhoods", build_single_candidate_group)
    monkeypatch.setattr(jaccard_join, "_paired_cells", paired_cells_spy)
    assert_matches_brute_force(
        spark, list(enumerate(core + peripheral + outliers)), n=1
    )
    pruned_counts, unpruned_counts, outlier_counts = zip(*row_counts)
    assert sum(pruned_counts) < 0.75 * unpruned_counts[0]
    assert set(outlier_counts) == {len(outliers) if rare_holders == 1 else 0}


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 300), st.floats(0, 1), st.integers(0, 2**32))
def test_sketch_filter_has_no_false_negatives_at_threshold(overlap, split, seed):
    words = [f"{seed}/{n}" for n in range(overlap * 5 // 4)]
    shingler = Shingler(PartEnum(0.8), 1)
    n_left = overlap + int(split * (len(words) - overlap))
    texts = [" ".join(words[:n_left]), " ".join(words[n_left - overlap :])]
    sizes, sketches = shingler.sketches(pa.array(texts))
    cell = {
        "n_shingles": sizes,
        "sketch": sketches,
        "component_id": [1, 2],
        "own": [0, seed % 2],
    }
    assert shingler.screen(pa.table(cell)).all()


@pytest.mark.parametrize("n_letters", [400, 1600])
def test_templated_texts_preserve_links_with_bounded_replication(
    spark, monkeypatch, n_letters
):
    texts, assignment_counts, original_verify = (
        make_templated_texts(n_letters),
        [],
        jaccard_join._verify,
    )
    texts += [
        text.replace(" first ", " second ", n % 6) for n, text in enumerate(texts[:60])
    ]

    def verify_spy(docs_df, assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_verify(docs_df, assignments_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    assert len(assert_matches_brute_force(spark, list(enumerate(texts)))) > 20
    assert sum(assignment_counts) < 2 * len(texts)


def test_counts_links_per_row_with_duplicates_and_edge_cases(spark):
    vocabulary = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(vocabulary[start : start + 100])
        for start in (0, 0, 0, 5, 10, 10, 15, 25, 90)
    ]
    rows = [*enumerate(texts), (None, texts[0]), *make_edge_case_documents()]
    shingle_sets = [
        get_shingles(row[1]) if row[0] is not None else set() for row in rows
    ]

    def count_expected_links(shingles: set) -> int:
        others = (other for other in shingle_sets if shingles and other is not shingles)
        return sum(
            5 * len(shingles & other) >= 4 * len(shingles | other) for other in others
        )

    result_df = count_links(create_documents_df(spark, rows)).select(
        "doc_id", "n_links"
    )
    assert_same_rows(
        result_df,
        [
            (row[0], count_expected_links(shingles))
            for row, shingles in zip(rows, shingle_sets)
        ],
    )


def test_empty_input_returns_no_members_or_links(spark):
    assert [
        df.count() for df in find_near_duplicates(create_documents_df(spark, []))
    ] == [0, 0]


def test_near_duplicate_components_query_matches_sql(spark, medium):
    result_df = queries.near_duplicate_components(spark, medium.folder)
    assert_matches_sql(
        result_df, queries.NEAR_DUPLICATE_COMPONENTS_SQL, medium.folder, "documents"
    )
