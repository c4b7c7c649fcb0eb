"""Run a job or a predefined query from the command line."""

import argparse
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from spanlab.execution import temporary_tables
from spanlab.functions.sequences import PADDING_SIDES
from spanlab.functions.tokens import PIECE_BPE, Vocabulary, read_vocabulary
from spanlab.plans.audit import audit_span_file
from spanlab.plans.export import export_fold_file, export_predictions, export_table
from spanlab.plans.fold_file import extend_fold_file, make_fold_file
from spanlab.plans.inputs import (
    PARTS,
    build_essay_table,
    load_span_file,
    validate_input_folder,
)
from spanlab.plans.preparation import (
    compare_vocabularies,
    prepare_fold,
    prepare_training_run,
)
from spanlab.plans.publishing import blend_prediction_files
from spanlab.plans.release import release_model, score_with_release
from spanlab.plans.scoring import score_with_heads, score_with_models, score_with_onnx
from spanlab.plans.training import cross_validate, train_from_fold_file
from spanlab.plans.uploads import apply_upload_folder, batch_sample_store
from spanlab.queries import (
    audit,
    evaluation,
    fitting,
    intake,
    sequences,
    splits,
    streams,
    vectors,
)
from spanlab.session import session_builder
from spanlab.sources.tables import write_table
from spanlab.streaming.uploads import watch_upload_folder

QUERIES = {
    name: query
    for module in (
        audit,
        evaluation,
        fitting,
        intake,
        sequences,
        splits,
        streams,
        vectors,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def run_query(
    spark: SparkSession, query: str, table_folder: str, output_folder: str
) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables and write the result."""
    return write_table(QUERIES[query](spark, table_folder), output_folder, query)


def parse_vocabulary(text: str) -> Vocabulary:
    """Parse a vocabulary argument with optional fields to check or set, e.g. ``file,pad_id=0``."""
    file, *stated = re.split(r",(size|start_id|end_id|pad_id)=", text)
    try:
        return read_vocabulary(
            file, **{name: int(value) for name, value in batched(stated, 2)}
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


# Job parameters map to CLI arguments; those without a default are positional.
JOBS = {
    "audit": audit_span_file,
    "validate": validate_input_folder,
    "load-spans": load_span_file,
    "load-essays": build_essay_table,
    "make-folds": make_fold_file,
    "extend-folds": extend_fold_file,
    "prepare": prepare_fold,
    "prepare-run": prepare_training_run,
    "compare-vocabularies": compare_vocabularies,
    "train": cross_validate,
    "train-on-folds": train_from_fold_file,
    "release": release_model,
    "score": score_with_models,
    "score-release": score_with_release,
    "score-heads": score_with_heads,
    "score-onnx": score_with_onnx,
    "blend": blend_prediction_files,
    "export": export_table,
    "export-folds": export_fold_file,
    "export-predictions": export_predictions,
    "apply-uploads": apply_upload_folder,
    "batch-store": batch_sample_store,
    "watch-uploads": watch_upload_folder,
    "query": run_query,
}

# argparse options by parameter name, shared across all jobs.
ARGUMENTS = {
    "span_file": {
        "help": "a headed CSV file of labelled spans, or a folder of such files"
    },
    "fold_file": {"help": "spans with their kfold, as 'make-folds' writes them"},
    "essay_folder": {
        "help": "the folder of essay files, or a .parquet table of essays"
    },
    "csv_file": {"help": "the one file to write, in place of an earlier one"},
    "order": {"nargs": "+", "help": "the columns to sort by"},
    "released_model": {
        "help": "the folder 'model' that 'release' wrote, or a copy of it"
    },
    "sample_store": {"help": "the folder 'samples' that 'apply-uploads' keeps"},
    "input_folder": {"help": "the folder with the span files and essay folders"},
    "table_folder": {"help": "the folder with the Parquet tables"},
    "upload_folder": {"help": "the folder in which delivered CSV files land"},
    "weights_folder": {"help": "the folder with the Parquet tables of stored weights"},
    "model_folder": {"help": "the folder with one file fold_<k>.onnx per fold"},
    "training_folder": {"help": "the output folder of 'train' or 'train-on-folds'"},
    "scoring_folder": {"help": "the output folder of a scoring job"},
    "output_folder": {
        "help": "where to write; only the outputs of this job are replaced"
    },
    "report_folder": {"help": "where to write the tables of the report"},
    "store_folder": {"help": "where the span table and the sample store are kept"},
    "job_folder": {"help": "where the job keeps its progress and its tables"},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "query",
        "help": ", ".join(sorted(QUERIES)),
    },
    "parts": {
        "choices": PARTS,
        "nargs": "+",
        "help": "the parts of the corpus (default: both)",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a bad row instead of quarantining it",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "n_folds": {"type": int, "help": "the number of folds"},
    "folds": {"type": int, "nargs": "+", "help": "the folds to work on (default: all)"},
    "held_out": {"type": int, "help": "the fold to validate on"},
    "seed": {"type": int, "help": "fixes every random choice"},
    "vocabulary": {
        "type": parse_vocabulary,
        "help": f"a file, by path or by its name in TOKENIZER_DIR (default: {PIECE_BPE.file})",
    },
    "vocabulary_name": {
        "help": "a file, by its name in TOKENIZER_DIR, its path or its URI"
    },
    "vocabularies": {
        "type": parse_vocabulary,
        "nargs": "+",
        "help": "the files to compare",
    },
    "max_len": {
        "type": int,
        "help": "the most ids in a model input, both marks included",
    },
    "padding_side": {"choices": PADDING_SIDES, "help": "where short rows are padded"},
    "batch_size": {"type": int, "help": "the rows in a batch"},
    "valid_batch_size": {
        "type": int,
        "help": "the rows in a validation batch, if different",
    },
    "resume": {
        "action": "store_true",
        "help": "keep the folds that an earlier run finished",
    },
    "patience": {
        "type": int,
        "help": "stop after this many checks in a row without a gain",
    },
    "min_gain": {
        "type": float,
        "help": "how far the held-out loss must fall to count as a gain",
    },
    "epochs": {"type": int, "help": "how often training will go through the batches"},
    "accumulation_steps": {
        "type": int,
        "help": "the batches that make one training step",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its output."""
    options = vars(_build_parser().parse_args(argv))
    job_name = options.pop("job")
    job = JOBS[job_name]
    if settings := inspect.signature(job).parameters.get("settings"):
        overrides = {
            field.name: options.pop(field.name) for field in fields(settings.default)
        }
        options["settings"] = replace(settings.default, **overrides)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spanlab").setLevel(logging.INFO)
    spark = session_builder(f"spanlab {job_name}").getOrCreate()
    with temporary_tables(spark):
        job(spark, **options).show(30, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spanlab", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for job_name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job_name, help=summary, description=description
        )
        for parameter, default in _get_parameter_defaults(job).items():
            _add_argument(subparser, parameter, default)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: str, default: object
) -> None:
    kwargs = dict(ARGUMENTS[parameter])
    if default is inspect.Parameter.empty:
        parser.add_argument(parameter, **kwargs)
        return
    if type(default) in (int, float, str):
        kwargs["help"] += f" (default: {default})"
    parser.add_argument(f"--{parameter.replace('_', '-')}", default=default, **kwargs)


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    """Return the defaults of a job's parameters after ``spark``, flattening ``settings``."""
    defaults = {}
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        defaults |= (
            vars(parameter.default) if name == "settings" else {name: parameter.default}
        )
    return defaults
