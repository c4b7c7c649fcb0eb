"""Generators for small edge-case test tables. All texts, IDs and numbers are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spanlab.schemas import CLASS_NAMES, SPAN_COLUMNS, TABLE_SCHEMAS

WORDS = "buses help towns because fares fell and rules are fair so pupils should vote".split()
# Deliberately malformed or unusual strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "A fair rule ",
    "A fair rule",
    "a fair rule ",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    '"quoted", with a comma and a back\\slash\\',
    '""',
    "two\nlines\r\nand\rmore\t",
    "no\xa0break \x92 \N{GRINNING FACE} <s> </s> <|endoftext|>",
    "\N{REPLACEMENT CHARACTER}",
    "\N{GRINNING FACE}",
    "  spaced   out  ",
]
DISCOURSE_TYPES = (
    ["Claim"] * 6 + ["Evidence"] * 5 + ["Lead"] * 2 + ["claim", "Evidence ", "", None]
)
RATINGS = [*CLASS_NAMES] * 6 + ["Effective ", "Unrated", "", None]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.25, 0.0, 1.0, 100.0]
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables, guaranteeing only key constraints and vector dimensions."""
    rng = random.Random(seed)
    train_essays = _essays(rng, 40, "A")
    test_essays = _essays(rng, 8, "B")
    test_essays.append((train_essays[5][0], "the same id with another text"))
    train_spans = _spans(rng, 300, "0", train_essays, stray=test_essays[4][0])
    test_spans = [
        span[:-1]
        for span in _spans(rng, 60, "1", test_essays, stray=train_essays[4][0])
    ]
    span_ids = sorted({span[0] for span in train_spans + test_spans}) + ["unknown"]
    template_ids = sorted({span[0] for span in test_spans})[3:] + ["extra"]
    return {
        "train_essays": train_essays,
        "test_essays": test_essays,
        "train_spans": train_spans,
        "test_spans": test_spans,
        "span_uploads": _generate_uploads(rng, train_spans, train_essays),
        "submission_template": _add_duplicates(
            rng, [(span_id, 0.2, None, 3.0) for span_id in template_ids]
        ),
        "span_scores": _add_duplicates(
            rng, [_generate_score(rng, span_ids) for _ in range(900)]
        ),
        "token_states": _add_duplicates(
            rng, [_generate_hidden_states(rng, span_id) for span_id in span_ids[::2]]
        ),
        "head_logits": _add_duplicates(
            rng,
            [
                _generate_logits(rng, span_id, fold)
                for span_id in span_ids[::3]
                for fold in (0, 7)
            ],
        ),
        "validation_log": _add_duplicates(rng, _generate_training_log(rng)),
        "head_weights": [_generate_head(rng, fold) for fold in (0, 1, 7)],
        "token_embeddings": [
            (token_id, _generate_numbers(rng, 16)) for token_id in range(2, 33000, 3)
        ],
    }


def write_tables(
    tables: dict[str, list[tuple]], output_dir: Path, n_files: int = 3
) -> None:
    for table_name, rows in tables.items():
        for part in range(n_files):
            write_part(output_dir, table_name, f"part-{part}", rows[part::n_files])


def write_part(
    output_dir: Path, table_name: str, part_name: str, rows: list[tuple]
) -> None:
    """Add one Parquet file to a table."""
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _to_arrow_type(sql_type)) for column, sql_type in fields]
    )
    (output_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, output_dir / f"{table_name}.parquet" / f"{part_name}.parquet")


def csv_text(
    records: list, line_terminator: str = "\n", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
        [SPAN_COLUMNS, *records]
    )
    return buffer.getvalue()


def _to_arrow_type(sql_type: str) -> pa.DataType:
    return (
        pa.list_(_to_arrow_type(sql_type[6:-1]))
        if sql_type.startswith("array")
        else ARROW_TYPES[sql_type]
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[1]] * (len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(rng.choices(WORDS, k=n_words)) + ". "


def _generate_numbers(rng: random.Random, *shape: int) -> list | float:
    return (
        [_generate_numbers(rng, *shape[1:]) for _ in range(shape[0])]
        if shape
        else rng.gauss(0, 1)
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        hours=12 * rng.randrange(5), microseconds=-rng.randrange(2)
    )


def _essays(rng: random.Random, n_essays: int, prefix: str) -> list[tuple]:
    texts = [
        _generate_text(rng, 990),
        "",
        " \n",
        "one\r\ntwo\rthree\r\r\n",
        _generate_text(rng, 1500),
    ]
    texts += ["\N{ZERO WIDTH NO-BREAK SPACE}" + EDGE_CASE_TEXTS[13]]
    texts += [
        _generate_text(rng, rng.randrange(5, 80)) for _ in range(n_essays - len(texts))
    ]
    essay_ids = [f"{prefix}HOT", f"_{prefix}", f".{prefix}", f"{prefix} +%20.txt"]
    essay_ids += [f"{prefix}{index:011X}" for index in range(n_essays - len(essay_ids))]
    return list(zip(essay_ids, texts))


def _spans(
    rng: random.Random, n_spans: int, prefix: str, essays: list[tuple], stray: str
) -> list[tuple]:
    essay_ids = [essay_id for essay_id, _ in essays]
    essay_id_pool = (
        essay_ids
        + [essay_ids[0]] * (len(essay_ids) // 2)
        + [None, "", "gone", essay_ids[0].lower(), stray]
    )
    rows = [
        (f"{prefix}long", essay_ids[4], _generate_text(rng, 1100), "Lead", "Effective")
    ]
    rows += [(f"{prefix}copied", essay_ids[6], "A fair rule ", "Claim", "Adequate")]
    for index in range(n_spans):
        text = (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.4
            else _generate_text(rng, rng.randrange(1, 40))
        )
        span_id = f"{prefix}0300{index:04d}e17"
        rows.append(
            (
                span_id,
                rng.choice(essay_id_pool),
                text,
                rng.choice(DISCOURSE_TYPES),
                rng.choice(RATINGS),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_uploads(
    rng: random.Random, spans: list[tuple], essays: list[tuple]
) -> list[tuple]:
    new_spans = _spans(rng, 40, "2", essays, stray="gone")
    texts = ["", csv_text([]), "\N{ZERO WIDTH NO-BREAK SPACE}", "\n\n"]
    for _ in range(12):
        updates = [
            (span[0], *rng.choice(new_spans)[1:])
            for span in rng.choices(spans[:25], k=4)
        ]
        malformed = [(), new_spans[0][:3], (*new_spans[1], ""), ("", *new_spans[2][1:])]
        records = (
            rng.choices(new_spans, k=5)
            + updates
            + rng.sample(spans, 2)
            + rng.sample(malformed, 2)
        )
        rng.shuffle(records)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        text = csv_text(records, rng.choice(["\n", "\r\n"]), quoting)
        texts.append(rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"]) + text)
    return [
        (f"spans {index:02d}+.csv", _generate_timestamp(rng), text)
        for index, text in enumerate(texts)
    ]


def _generate_score(rng: random.Random, span_ids: list[str]) -> tuple:
    scores = [
        rng.choice(EDGE_CASE_NUMBERS) if rng.random() < 0.2 else rng.random()
        for _ in range(3)
    ]
    span_id = span_ids[0] if rng.random() < 0.3 else rng.choice(span_ids)
    # Fold 9 has only invalid rows (all-zero scores).
    fold = rng.choice([0, 0, 1, 1, 7, 7, 9])
    return (
        span_id,
        fold,
        *([0.0] * 3 if fold == 9 else scores),
        _generate_timestamp(rng),
    )


def _generate_hidden_states(rng: random.Random, span_id: str) -> tuple:
    n_tokens = rng.randrange(6)
    vectors = _generate_numbers(rng, n_tokens, 16)
    mask = [rng.choice([0, 1, 1]) for _ in range(n_tokens)]
    match rng.randrange(16):
        case 0:
            vectors = None
        case 1:
            mask = None
        case 2:
            mask.append(1)
        case 3 if n_tokens:
            vectors[-1][3], mask[-1] = rng.choice([math.nan, -math.inf]), 0
    return span_id, vectors, mask


def _generate_logits(rng: random.Random, span_id: str, fold: int) -> tuple:
    head_logits = _generate_numbers(rng, rng.choice([0, 1, 5, 5, 5]), 3)
    if head_logits and rng.random() < 0.4:
        head_logits[0][rng.randrange(3)] = rng.choice(
            [math.nan, math.inf, 1000.0, -1000.0, 3e38]
        )
    return span_id, fold, rng.randrange(6), None if rng.random() < 0.05 else head_logits


def _generate_training_log(rng: random.Random) -> list[tuple]:
    rows = []
    for fit_index in range(40):
        loss = 1.0
        drift = rng.choice([0.0, 0.0004, 0.002])
        eval_interval = rng.choice([1500, 1500 * 300])
        for eval_index in range(300 if fit_index == 0 else rng.randrange(1, 25)):
            loss += rng.gauss(-0.003 if fit_index == 0 else -drift, 0.001)
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                is_invalid = fit_index == 1 or rng.random() < 0.1
                value = (
                    rng.choice(EDGE_CASE_NUMBERS[:4])
                    if is_invalid
                    else round(loss + rng.random() / 999, 3)
                )
                rows.append(
                    (
                        fit_index // 4,
                        fit_index % 4,
                        eval_index * eval_interval,
                        value,
                        _generate_timestamp(rng),
                    )
                )
    return rows


def _generate_head(rng: random.Random, fold: int) -> tuple:
    shapes = [(3, 16), (3,), (8, 16), (8,), (8,), ()]
    return fold, *(_generate_numbers(rng, *shape) for shape in shapes)
