"""Tests for the CLI and the temporary storage used by its jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from spanlab import cli
from spanlab.execution import (
    materialize,
    run_concurrently,
    get_shared_dir,
    temporary_tables,
)
from spanlab.functions.tokens import BYTE_BPE
from spanlab.sources.csv_files import read_predictions


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and "_folder" in capsys.readouterr().out


def test_vocabulary_is_loaded_from_file_and_validated(capsys):
    assert cli.parse_vocabulary("byte_bpe_50k.json") == BYTE_BPE.pinned()
    assert cli.parse_vocabulary("piece_bpe_32k.model,size=32000,pad_id=0").pad_id == 0
    with pytest.raises(SystemExit):
        cli.main(
            ["prepare", "in", "out", "--vocabulary", "piece_bpe_32k.model,end_id=7"]
        )
    assert "end_id of piece_bpe_32k.model is 2, not 7" in capsys.readouterr().err


def test_output_directory_is_named_after_query(spark, small, tmp_path):
    cli.main(["query", "column_info", small.folder, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "column_info")).count() == 6


def test_temporary_tables_cleans_up_only_tables_created_in_context(spark):
    persistent_df = materialize(spark.range(3))
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    with temporary_tables(spark):
        (temporary_df,) = run_concurrently(lambda: materialize(spark.range(5)))
        assert temporary_df.count() == 5
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before
    assert persistent_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
