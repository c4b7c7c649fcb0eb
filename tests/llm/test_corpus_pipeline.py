"""Test that each pipeline stage takes effect and that clean documents are retained."""

import random
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spanlab.execution import create_local_df, materialize
from spanlab.llm.queries import read
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
)
from tests.support import get_physical_plan

BENCHMARK_ITEMS = [
    generate_text(random.Random(22), 40),
    "Who wrote Middlemarch? Eliot",
    "中国的首都是哪里？北京",
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items_df = create_local_df(
        spark, list(enumerate([*BENCHMARK_ITEMS, None])), "item_id long, text string"
    )
    items_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_applies_expected_changes(spark, folder):
    rng = random.Random(23)
    languages = rng.choices(["en", "de", "fr"], k=150)
    rows = [
        (n, generate_text(rng, 150, lang), lang, f"s{n % 4}")
        for n, lang in enumerate(languages)
    ]
    rows += [
        (200, *rows[0][1:]),
        (201, apply_random_edits(rng, rows[1][1], 2), *rows[1][2:]),
        rows[2],
    ]
    rows += [
        (n, f"{generate_text(rng, 99)} {item}", "en", "s0")
        for n, item in enumerate(BENCHMARK_ITEMS, 202)
    ]
    rows += [(None, generate_text(rng, 50), None, None)]
    rows += [*make_edge_case_documents()[:4], make_edge_case_documents()[-1]]
    docs_df = create_documents_df(spark, rows)
    columns = docs_df.columns
    id_counts = Counter(row[0] for row in rows)
    changes = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == columns
        prev_counts = id_counts
        id_counts = Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        changes[name] = set(prev_counts - id_counts), set(id_counts - prev_counts)
    assert changes["language_id"] == ({9000, 9001, 9002, 9003}, set())
    assert changes["near_duplicates"] == ({200, 201, 2}, set())
    assert changes["decontamination"] == ({202, 203, 204}, set())
    assert changes["mixing"][1] and max(id_counts.values()) == 2
    assert changes["sharding"] == (set(), set())
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name not in ("size", "shard", "slot")
    ]
    assert docs_df.select(
        [f"`{name}`" for name in passthrough_cols]
    ).distinct().collect() == [(*passthrough_cols,)]
    assert docs_df.select("shard", "slot").distinct().count() == id_counts.total()
    assert docs_df.select("doc_id", "shard").distinct().count() == len(id_counts)


def test_mix_favors_high_quality_documents_with_one_python_eval(spark, medium):
    mixed_df = corpus_pipeline.mix(
        spark, read(spark, medium.folder, "documents"), medium.folder
    )
    assert get_physical_plan(mixed_df).count("EvalPython") == 1
    id_counts = Counter(row.doc_id for row in mixed_df.select("doc_id").collect())
    low_quality_mean, high_quality_mean = (
        mean(
            id_counts[label["doc_id"]]
            for label in medium["labels"]
            if label["quality"] == quality
        )
        for quality in (0, 1)
    )
    assert low_quality_mean < high_quality_mean - 0.1


def test_empty_input_returns_no_rows(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_cli_processes_sample_corpus(spark, small, tmp_path):
    corpus_pipeline.main([small.folder, str(tmp_path / "shards")])
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    slots = pq.read_table(tmp_path / "shards" / "shard=3")["slot"].to_pylist()
    assert slots == list(range(len(slots)))
    input_rows = {tuple(doc.values()) for doc in small["documents"]}
    assert {row[:5] for row in rows} <= input_rows and len(rows) > len(input_rows)
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert not any(
        item["text"] in row.text for item in small["benchmark"] for row in rows
    )
    assert {row.shard for row in rows} == set(range(16))
