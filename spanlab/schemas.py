"""Column names and explicit schemas.

A span is a passage of an essay; its columns are prefixed with ``discourse``. Schemas are never
inferred, because hexadecimal ids such as ``003000007e17`` would be parsed as numbers.
"""

from pyspark.sql.types import ArrayType, IntegerType, LongType

# Ratings in class order: a rating's label is its index in this tuple.
CLASS_NAMES = ("Ineffective", "Adequate", "Effective")
# Rating assigned to unlabelled spans during preprocessing.
PLACEHOLDER_RATING = "Adequate"

N_CLASSES = len(CLASS_NAMES)
SCORE_COLUMNS = tuple(name.lower() for name in CLASS_NAMES)

UNLABELLED_COLUMNS = ("discourse_id", "essay_id", "discourse_text", "discourse_type")
RATING_COLUMN = "discourse_effectiveness"
SPAN_COLUMNS = (*UNLABELLED_COLUMNS, RATING_COLUMN)

SPAN_SCHEMA = ", ".join(f"{name} string" for name in SPAN_COLUMNS)
UNLABELLED_SCHEMA = ", ".join(f"{name} string" for name in UNLABELLED_COLUMNS)
FOLD_FILE_SCHEMA = f"{SPAN_SCHEMA}, kfold int"
ESSAY_SCHEMA = "essay_id string, essay_text string"
UPLOAD_SCHEMA = "file_name string, received_at timestamp, csv_text string"

# Elements are non-nullable so Spark can skip the per-element null check on these large arrays.
ID_ARRAY_TYPE = ArrayType(IntegerType(), containsNull=False)
ID_MATRIX_TYPE = ArrayType(
    ArrayType(LongType(), containsNull=False), containsNull=False
)

_SCORE_FIELDS_DDL = ", ".join(f"{name} double" for name in SCORE_COLUMNS)

TABLE_SCHEMAS = {
    "train_spans": SPAN_SCHEMA,
    "test_spans": UNLABELLED_SCHEMA,
    "train_essays": ESSAY_SCHEMA,
    "test_essays": ESSAY_SCHEMA,
    "span_uploads": UPLOAD_SCHEMA,
    "submission_template": f"discourse_id string, {_SCORE_FIELDS_DDL}",
    "span_scores": f"discourse_id string, fold bigint, {_SCORE_FIELDS_DDL}, scored_at timestamp",
    "token_states": (
        "discourse_id string, hidden_state array<array<float>>, attention_mask array<int>"
    ),
    "head_logits": "discourse_id string, fold bigint, batch_id bigint, logits array<array<float>>",
    "validation_log": (
        "run_id bigint, fold bigint, step bigint, valid_loss double, logged_at timestamp"
    ),
    "head_weights": (
        "fold bigint, output_weight array<array<float>>, output_bias array<float>, "
        "attention_weight array<array<float>>, attention_bias array<float>, "
        "score_weight array<float>, score_bias float"
    ),
    "token_embeddings": "token_id bigint, embedding array<float>",
}
