"""Tests for the classifier as a pipeline stage and for vocabularies stored only on the driver."""

import math
import shutil
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import TrainValidationSplit

from spanlab.execution import create_local_df
from spanlab.functions.tokens import BYTE_BPE, Vocabulary, read_vocabulary, tokenize
from spanlab.operators.screening import with_label
from spanlab.plans.release import release_model, score_with_release
from spanlab.sources.tables import read_corpus, read_table
from spanlab.sources.vocabulary_files import VocabularyChangedError
from spanlab.training.estimator import SpanClassifier, SpanClassifierModel
from tests import plain
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def own(tmp_path) -> Vocabulary:
    """Return a vocabulary backed by a temporary file that tests can safely modify."""
    vocabulary_path = shutil.copyfile(
        plain.get_vocabulary_path(BYTE_BPE.file), tmp_path / "own.json"
    )
    return replace(BYTE_BPE, file=str(vocabulary_path))


def overwrite_vocabulary(path: str | Path) -> None:
    shutil.copyfile(plain.get_vocabulary_path("word_bpe_49k.json"), path)


def test_executors_do_not_need_vocabulary_file(spark, own, monkeypatch):
    expected_ids = np.array(plain.byte_ids("Buses help us all."), "<u2").tobytes()
    monkeypatch.setenv("TOKENIZER_DIR", str(Path(own.file).parent))
    by_name = read_vocabulary("own.json")
    by_uri = read_vocabulary(Path(own.file).as_uri())
    texts = create_local_df(spark, [("Buses help us all.",)], "text string")
    tokens = texts.select(tokenize("text", by_name).ids, tokenize("text", by_uri).ids)
    Path(own.file).unlink()
    assert tokens.collect() == [(expected_ids, expected_ids)]


def test_estimator_supports_mllib_pipelines_tuning_and_persistence(
    spark, small, tmp_path
):
    spans, essays = read_corpus(spark, small.folder, "train")
    train_df = with_label(spans).join(essays.toDF("essay_id", "essay"), "essay_id")
    valid_condition = (
        "label IS NOT NULL AND discourse_type != '' AND discourse_text != ''"
    )
    stages = [
        SQLTransformer(statement=f"SELECT * FROM __THIS__ WHERE {valid_condition}"),
        SpanClassifier(essayCol="essay", labelCol="label"),
    ]
    Pipeline(stages=stages).save(str(tmp_path / "recipe"))
    pipeline = Pipeline.load(str(tmp_path / "recipe"))
    tuner = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=[{pipeline.getStages()[1].maxLen: n} for n in (2, 128)],
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        seed=1,
    )
    tuner.fit(train_df).bestModel.stages[1].save(str(tmp_path / "model"))
    model = SpanClassifierModel.load(str(tmp_path / "model"))
    assert model.settings.max_len == 128

    edge_cases = [
        ("Claim", "Buses help", ""),
        ("", "a", "b"),
        ("Claim", None, "b"),
        ("Claim", "a", None),
    ]
    schema = "discourse_type string, discourse_text string, essay string"
    scored = model.transform(create_local_df(spark, edge_cases, schema))
    assert "Exchange" not in get_physical_plan(scored)
    valid_row, *invalid_rows = scored.collect()
    assert valid_row.n_tokens == len(plain.piece_ids("Claim Buses help"))
    assert [row[3:] for row in invalid_rows] == [(None, None, None)] * 3


def test_released_model_beats_class_prior_and_is_portable(
    spark, medium, tmp_path, monkeypatch
):
    inputs = medium.write_input_folder(tmp_path / "input")
    rows = release_model(spark, inputs, str(tmp_path)).collect()
    samples = {
        (split, sample.id): sample
        for split in ("train", "test")
        for sample in plain.samples(medium, split, plain.byte_ids)
    }
    assert_same_rows(
        [row[:3] for row in rows], [(*k, len(s.tokens)) for k, s in samples.items()]
    )
    labelled = [
        (samples[row[:2]].label, row[3:]) for row in rows if row.source == "train"
    ]
    counts = Counter(label for label, _ in labelled)
    prior_loss = -sum(n * math.log(n / len(labelled)) for n in counts.values())
    assert (
        -sum(math.log(scores[label]) for label, scores in labelled) < 0.9 * prior_loss
    )
    test_means = np.mean([row[3:] for row in rows if row.source == "test"], axis=0)
    assert test_means == pytest.approx(
        [counts[n] / len(labelled) for n in range(3)], abs=0.1
    )
    with pytest.raises(FileExistsError):
        release_model(spark, inputs, str(tmp_path))

    monkeypatch.delenv("TOKENIZER_DIR")
    model_copy = tmp_path / "elsewhere"
    shutil.copytree(
        tmp_path / "model", model_copy, ignore=shutil.ignore_patterns("*.crc")
    )
    assert_same_rows(
        score_with_release(spark, inputs, str(model_copy), str(tmp_path / "again")),
        rows,
    )
    monkeypatch.undo()
    overwrite_vocabulary(next(model_copy.rglob("vocabulary")))
    with pytest.raises(VocabularyChangedError):
        PipelineModel.load(str(model_copy))
