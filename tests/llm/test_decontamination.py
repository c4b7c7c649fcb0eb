"""Test block-max WAND against exhaustive BM25, and detection of injected benchmark items."""

import math
import random
import re
from collections import Counter
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanlab.execution import create_local_df, materialize
from spanlab.llm import decontamination, mapped, queries
from spanlab.llm.arrays import mix64
from spanlab.llm.bm25 import Bm25Index
from spanlab.llm.decontamination import (
    ItemIndex,
    ContaminationRule,
    Query,
    drop_contaminated,
    find_contamination,
    split_items,
)
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

ITEM_SCHEMA = "item_id long, question string, answer string"
TERM_STRATEGY = st.integers(0, 14)


def reference_bm25(query: set, entry: list, entries: list) -> float:
    score = 0
    relative_length = len(entry) * len(entries) / sum(map(len, entries))
    for term, term_freq in Counter(term for term in entry if term in query).items():
        doc_freq = sum(term in other for other in entries)
        idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        score += (
            idf * term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * relative_length))
        )
    return score


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(TERM_STRATEGY, min_size=1, max_size=12), max_size=40),
    st.sets(st.integers(0, 20)),
    st.sampled_from([0.05, 0.3, 0.5, 0.8, 1.0]),
    st.integers(1, 5),
)
def test_wand_returns_exactly_the_entries_above_the_threshold(
    entries, query, threshold, block_size
):
    terms = mix64(np.array(sum(entries, []), np.uint64))
    index = Bm25Index(terms, np.array(list(map(len, entries)), np.int64), block_size)
    _, term_ids = index.find_terms(mix64(np.array(list(query), np.uint64)))
    scores = [
        reference_bm25(query, entry, entries)
        / reference_bm25(set(entry), entry, entries)
        for entry in entries
    ]
    expected = {n: score for n, score in enumerate(scores) if score >= threshold - 1e-9}
    assert dict(index.search(term_ids.tolist(), threshold)) == pytest.approx(expected)


@pytest.mark.parametrize("n_words", [3, 4, 5, 64, 66, 300])
def test_verbatim_item_fully_matches_at_every_offset(n_words):
    rng = random.Random(14)
    item = {
        "item_id": 7,
        "question": generate_text(rng, n_words - 2),
        "answer": generate_text(rng, 2),
    }
    item |= {"question_sharers": 1, "answer_sharers": 1}
    item_text = f"{item['question']} {item['answer']}"
    texts = [
        f"{generate_text(rng, n)} {item_text} {generate_text(rng, n % 3)}"
        for n in range(140)
    ]
    leaks = ItemIndex(pa.Table.from_pylist([item]), ContaminationRule()).leaks(
        Query.of(pa.array(texts))
    )
    assert leaks == [[pytest.approx((7, 1, 1, 1))]] * len(texts)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 6000])
def test_detects_injected_items_without_false_positives(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(15)
    items = [
        (n, generate_text(rng, 30, "de"), generate_text(rng, 12, "de"))
        for n in range(30)
    ]
    item_texts = [f"{question}\n{answer}" for _, question, answer in items]
    items += [
        items[0],
        (40, None, None),
        (41, "Der", "die"),
        (None, generate_text(rng, 20, "de"), None),
    ]
    cases = {
        0: ([0], item_texts[0]),
        1: ([1], item_texts[1].upper().replace(" ", ",\xa0 ")),
        2: ([2], apply_random_edits(rng, item_texts[2], 4)),
        3: ([3], items[3][1]),
        4: ([4], items[4][2]),
        5: (
            [5, 6],
            f"{item_texts[5]} {generate_text(rng, 50_000, 'de')} {item_texts[6]}",
        ),
        6: ([None], items[-1][1]),
        7: ([], " ".join(rng.sample(item_texts[7].split(), 42))),
        8: ([], " ".join(item_texts[8].split()[:7])),
    } | {n: ([], "") for n in range(9, 200)}
    rows = [
        (n, f"{generate_text(rng, 90, 'de')} {cases[n][1]} {generate_text(rng, 9)}")
        for n in cases
    ]
    docs_df = create_documents_df(spark, rows + make_edge_case_documents())
    items = with_conflicting_columns(create_local_df(spark, items, ITEM_SCHEMA))

    results = {row.doc_id: row for row in find_contamination(docs_df, items).collect()}
    expected = {n: ids for n, (ids, _) in cases.items()} | {
        row[0]: [] for row in make_edge_case_documents()
    }
    assert {
        n: [leak.item_id for leak in row.leaks] for n, row in results.items()
    } == expected
    assert all(row.contaminated == bool(row.leaks) for row in results.values())
    assert [results[n].leaks[0][2:] for n in (0, 3, 4, 6)] == [
        (1, 1),
        (1, 0),
        (0, 1),
        (1, None),
    ]

    clean_df = drop_contaminated(docs_df, items)
    assert clean_df.columns == docs_df.columns
    expected_clean_ids = [
        row[:1] for row in rows + make_edge_case_documents() if not expected[row[0]]
    ]
    assert_same_rows(clean_df.select("doc_id"), expected_clean_ids)


@pytest.mark.parametrize("index_bytes", [decontamination.INDEX_BYTES, 6000])
def test_boilerplate_is_flagged_only_with_rest_of_item(spark, monkeypatch, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    rng = random.Random(16)
    question = "Which one of the following statements about the text is true?"
    answer = "None of the answers that are given above is the correct one."
    passage = generate_text(rng, 40, "de")
    duplicate_question = generate_text(rng, 12, "de")
    items = [(n, generate_text(rng, 12, "de"), answer) for n in range(10)]
    items += [(n, question, generate_text(rng, 4, "de")) for n in range(10, 20)]
    items += [(n, passage, generate_text(rng, 4, "de")) for n in range(20, 30)]
    items += [(n, duplicate_question, "Yes.") for n in range(30, 40)] + [
        (40, question, answer)
    ]
    cases = {
        answer: [],
        question: [],
        items[3][1]: [3],
        f"{items[4][1]} {answer}": [4],
        f"{question} {items[15][2]}": [15],
        passage: list(range(20, 30)),
        duplicate_question: list(range(30, 40)),
        f"{question} {answer}": [40],
    }
    rows = [
        (n, f"{generate_text(rng, 50)} {text} {generate_text(rng, 50)}")
        for n, text in enumerate(cases)
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows), create_local_df(spark, items, ITEM_SCHEMA)
    )
    leak_rows = result_df.orderBy("doc_id").select("leaks.item_id").collect()
    assert [row.item_id for row in leak_rows] == list(cases.values())


def test_short_items_and_scripts_without_spaces(spark):
    items = [
        "Who wrote Middlemarch? Eliot",
        "中国的首都是哪一座城市？北京",
        "เมืองหลวงของประเทศไทยคืออะไร กรุงเทพ",
        "Capital? Paris",
        "Yes",
        "of the",
        "?!",
    ]
    cases = {
        "A quiz asks: who wrote Middlemarch - Eliot, of course.": [0],
        "Who wrote Middlemarch? Nobody knows. Eliot": [],
        "今天的问题是中国的首都是哪一座城市？北京就是答案。": [1],
        "北京是一座很大的城市，也是中国的首都。": [],
        "คำถามวันนี้เมืองหลวงของประเทศไทยคืออะไร กรุงเทพครับ": [2],
        "So, Capital?\nParis it is.": [3],
        "The capital, Paris, is one of the largest. Yes it is.": [],
        "Really?\n Yes\r\nGood?!": [4],
    }
    benchmark_df = create_local_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    result_df = find_contamination(
        create_documents_df(spark, list(enumerate(cases))), split_items(benchmark_df)
    )
    leak_rows = result_df.orderBy("doc_id").select("leaks.item_id").collect()
    assert [row.item_id for row in leak_rows] == list(cases.values())


def test_leaks_match_brute_force_reference(spark):
    rng = random.Random(17)
    rule = ContaminationRule()
    vocabulary = [f"w{n}" for n in range(12)]
    items = [
        (n, *(rng.choices(vocabulary, k=rng.randint(2, 25)) for _ in "qa"))
        for n in range(25)
    ]
    texts = [rng.choices(vocabulary, k=rng.randint(0, 300)) for _ in range(60)]
    for text, (_, question, answer) in zip(texts * 2, rng.choices(items, k=100)):
        position, excerpt = (
            rng.randint(0, len(text)),
            (question + answer)[rng.randint(0, 8) :],
        )
        text[position:position] = [
            word if rng.random() < 0.85 else "other" for word in excerpt
        ]

    def get_trigrams(tokens: list[str]) -> list[tuple]:
        return list(zip(tokens, tokens[1:], tokens[2:]))

    item_entries = [
        (n, get_trigrams(question + answer)) for n, question, answer in items
    ]
    item_entries += [
        (n, get_trigrams(part))
        for n, *parts in items
        for part in parts
        if len(part) >= 10
    ]
    entries = [entry for _, entry in item_entries]
    expected = []
    weights = [
        {term: reference_bm25({term}, entry, entries) for term in entry}
        for entry in entries
    ]
    for (doc_id, text), (item_id, question, answer) in product(enumerate(texts), items):
        candidate_terms = set()
        for start in range(0, len(text), 64):
            passage = set(get_trigrams(text)[start : start + 128])
            for term_weights in compress(
                weights, (entry_item_id == item_id for entry_item_id, _ in item_entries)
            ):
                score = sum(
                    term_weights[term] for term in passage & term_weights.keys()
                ) / sum(term_weights.values())
                if score >= rule.min_score - 1e-9:
                    candidate_terms |= passage
        match_offsets = [
            n
            for n, term in enumerate(get_trigrams(question + answer))
            if term in candidate_terms
        ]
        covered = [
            any(0 <= n - offset < 3 for offset in match_offsets)
            for n in range(len(question + answer))
        ]
        parts = covered, covered[: len(question)], covered[len(question) :]
        min_words = min(rule.min_words, len(covered))
        if any(
            sum(part) >= max(min_words, rule.min_overlap * len(part)) for part in parts
        ):
            expected.append((doc_id, item_id, np.mean(parts[1]), np.mean(parts[2])))

    docs_df = create_documents_df(
        spark, [(n, " ".join(text)) for n, text in enumerate(texts)]
    )
    items_df = create_local_df(
        spark, [(n, " ".join(q), " ".join(a)) for n, q, a in items], ITEM_SCHEMA
    )
    result_df = (
        find_contamination(docs_df, items_df)
        .selectExpr("doc_id", "inline(leaks)")
        .drop("bm25")
    )
    assert len(expected) > 40
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "mounted", [mapped.MOUNTED, "nothing"], ids=["mounted", "fetched"]
)
def test_sharded_index_scans_documents_once_without_copying(
    spark, monkeypatch, mounted
):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", 1000)
    monkeypatch.setattr(mapped, "MOUNTED", mounted)
    rng = random.Random(18)
    items = [(n, generate_text(rng, 30), generate_text(rng, 5)) for n in range(60)]
    texts = [f"{question} {answer}" for _, question, answer in items] + [
        generate_text(rng, 99)
    ]
    docs_df = materialize(
        create_documents_df(spark, list(enumerate(texts))).select("doc_id", "text")
    )
    clean_df = drop_contaminated(docs_df, create_local_df(spark, items, ITEM_SCHEMA))
    assert re.findall("Scan|EvalPython", get_physical_plan(clean_df)) == [
        "EvalPython",
        "Scan",
    ]
    assert sorted(clean_df.inputFiles()) == sorted(docs_df.inputFiles())
    assert clean_df.collect() == [(60, texts[60])]


def test_handles_empty_items_or_documents(spark):
    items_df = create_local_df(
        spark, [(1, "one two three four five", "six")], ITEM_SCHEMA
    )
    assert find_contamination(create_documents_df(spark, []), items_df).collect() == []
    docs_df = create_documents_df(spark, [(1, "one two three four five six")])
    assert find_contamination(docs_df, items_df.limit(0)).collect() == [(1, False, [])]


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Two?\nThree. ", "Only one.", "Pick: b", "", None]
    items_df = split_items(
        create_local_df(spark, list(enumerate(texts)), "item_id long, text string")
    )
    expected = [
        ("One. Two?\n", "Three. "),
        ("", "Only one."),
        ("Pick: ", "b"),
        ("", ""),
        (None, None),
    ]
    assert [row[1:] for row in sorted(items_df.collect())] == expected


def test_query_flags_documents_containing_benchmark_items(spark, medium):
    items = [item["text"].casefold() for item in medium["benchmark"]]
    texts = {doc["doc_id"]: doc["text"].casefold() for doc in medium["documents"]}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert sum(is_contaminated for _, is_contaminated in expected) > 10
    result_df = queries.benchmark_leaks(spark, medium.folder)
    assert_same_rows(result_df.select("doc_id", "contaminated"), expected)
