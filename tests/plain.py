"""Row-by-row Python reference implementations used to verify the Spark jobs."""

import csv
import io
import math
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import batched, count
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import sentencepiece
import tokenizers

from tests.support import InputTables

LABELS = {"Ineffective": 0, "Adequate": 1, "Effective": 2}
START_ID, END_ID, PAD_ID = 1, 2, 32000


class Sample(NamedTuple):
    id: str
    essay_id: str
    type: str
    prompt: tuple[int, ...]
    essay: tuple[int, ...]
    label: int

    @property
    def tokens(self) -> tuple[int, ...]:
        return self.prompt + self.essay

    def framed(self, max_len: int = 1024) -> list[int]:
        return [START_ID, *self.tokens[: max_len - 2], END_ID]


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def piece_tokenizer() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        get_vocabulary_path("piece_bpe_32k.model")
    )


@cache
def json_tokenizer(name: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def piece_ids(text: str) -> tuple[int, ...]:
    return tuple(piece_tokenizer().encode(text))


def byte_ids(text: str) -> tuple[int, ...]:
    return tuple(
        json_tokenizer("byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    )


def encode_words(text: str) -> tuple[int, ...]:
    return tuple(
        json_tokenizer("word_bpe_49k.json").encode(text, add_special_tokens=False).ids
    )


def build_samples(
    spans: list[dict], essays: list[dict], encode=piece_ids
) -> list[Sample]:
    """Build samples from valid spans, keeping duplicates, sorted by token count and then ID."""
    essay_tokens = {
        essay["essay_id"]: encode(io.StringIO(essay["essay_text"], newline=None).read())
        for essay in essays
    }
    result = []
    for span in spans:
        discourse_type = span["discourse_type"]
        text = span["discourse_text"]
        essay_id = span["essay_id"]
        label = LABELS.get(span.get("discourse_effectiveness", "Adequate"))
        if discourse_type and text and essay_id in essay_tokens and label is not None:
            prompt = encode(f"{discourse_type} {text}")
            result.append(
                Sample(
                    span["discourse_id"],
                    essay_id,
                    discourse_type,
                    prompt,
                    essay_tokens[essay_id],
                    label,
                )
            )
    return sorted(result, key=lambda sample: (len(sample.tokens), sample.id))


@cache
def samples(tables: InputTables, part: str = "train", encode=piece_ids) -> list[Sample]:
    return build_samples(tables[f"{part}_spans"], tables[f"{part}_essays"], encode)


def collate_samples(
    sorted_samples: list[Sample],
    batch_size: int = 8,
    max_len: int = 1024,
    padding_side: str = "right",
):
    """Yield (batch ID, span IDs, padded input IDs, attention mask, labels) for each batch."""
    for batch_id, batch in enumerate(batched(sorted_samples, batch_size)):
        sequences = [sample.framed(max_len) for sample in batch]
        input_ids = np.full((len(batch), max(map(len, sequences))), PAD_ID)
        for row, sequence in zip(input_ids, sequences):
            start = 0 if padding_side == "right" else len(row) - len(sequence)
            row[start : start + len(sequence)] = sequence
        mask = (input_ids != PAD_ID).astype(int)
        yield batch_id, [s.id for s in batch], input_ids.tolist(), mask.tolist(), [
            s.label for s in batch
        ]


def iter_fold_splits(sorted_samples: list[Sample], folds: dict[str, int]):
    """Yield (held-out fold, split name, samples) for each non-empty train or validation split."""
    for fold in sorted(set(folds.values())):
        for split in ("train", "valid"):
            if split_samples := [
                s
                for s in sorted_samples
                if (folds[s.essay_id] == fold) == (split == "valid")
            ]:
                yield fold, split, split_samples


def build_batch_manifest(
    sorted_samples: list[Sample],
    folds: dict,
    batch_size=8,
    max_len=1024,
    accumulation_steps=1,
    epochs=5,
):
    for fold, split, split_samples in iter_fold_splits(sorted_samples, folds):
        masks = [
            np.array(batch[3])
            for batch in collate_samples(split_samples, batch_size, max_len)
        ]
        n_tokens = sum(mask.sum() for mask in masks)
        padded_size = sum(mask.size for mask in masks)
        steps = len(split_samples) / batch_size, len(split_samples) * epochs // (
            batch_size * accumulation_steps
        )
        train_steps = steps if split == "train" else (None, None)
        yield fold, split, len(split_samples), len(
            masks
        ), n_tokens, padded_size - n_tokens, *train_steps


def assign_folds_greedily(
    sizes: dict, n_folds: int = 5, loads: list[int] | None = None
) -> dict:
    loads, folds = list(loads or [0] * n_folds), {}
    for size, essay_id in sorted(
        ((size, essay_id) for essay_id, size in sizes.items()), reverse=True
    ):
        folds[essay_id] = loads.index(min(loads))
        loads[folds[essay_id]] += size
    return folds


def assign_essay_folds(tables: InputTables, n_folds: int = 5) -> dict[str, int]:
    sizes = Counter(
        span["essay_id"] for span in tables["train_spans"] if span["essay_id"]
    )
    return assign_folds_greedily(sizes, n_folds)


def extend_essay_folds(tables: InputTables) -> list[tuple]:
    """Return (essay ID, fold, row count, is new) for each essay after applying all uploads."""
    existing_folds = assign_essay_folds(tables)
    loads = [0] * 5
    sizes = Counter(
        span[1] for span in upsert_uploaded_spans(tables).values() if span[1]
    )
    for essay_id, fold in existing_folds.items():
        loads[fold] += sizes[essay_id]
    new_folds = assign_folds_greedily(
        {
            essay_id: sizes[essay_id]
            for essay_id in sizes.keys() - existing_folds.keys()
        },
        loads=loads,
    )
    return [
        (essay_id, fold, sizes[essay_id], essay_id in new_folds)
        for essay_id, fold in (existing_folds | new_folds).items()
    ]


def parse_csv_records(text: str) -> list[list[str]]:
    csv.field_size_limit(2**30)
    return list(
        filter(None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="")))
    )


def build_appended_span_csv(tables: InputTables) -> str:
    """Return the labelled spans as CSV, with each upload appended without its header."""
    buffer = io.StringIO()
    spans = sorted(tables["train_spans"], key=itemgetter("discourse_id"))
    csv.writer(buffer, lineterminator="\n").writerows(
        [spans[0], *map(dict.values, spans)]
    )
    for upload in sorted(
        tables["span_uploads"], key=itemgetter("received_at", "file_name")
    ):
        buffer.write(upload["csv_text"].partition("\n")[2] + "\n")
    return buffer.getvalue()


def parse_numbered_spans(text: str) -> list[tuple]:
    """Parse valid span records, prefixing each with its position in the file and in its essay."""
    valid_records = [
        fields
        for fields in parse_csv_records(text)[1:]
        if len(fields) == 5 and fields[0]
    ]
    essay_counters = defaultdict(count)
    return [
        (
            position,
            next(essay_counters[fields[1]]) if fields[1] else None,
            *(f or None for f in fields),
        )
        for position, fields in enumerate(valid_records)
    ]


def assert_stratified(
    spans: list[dict], folds: dict[str, int], n_folds: int = 5
) -> None:
    """Assert that folds are balanced per stratum and overall, as far as grouping by essay allows."""
    strata: dict[object, Counter] = {}
    for span in spans:
        discourse_type = span["discourse_type"]
        rating = span["discourse_effectiveness"]
        if span["essay_id"]:
            for stratum in (
                f"{discourse_type}_{rating}" if discourse_type and rating else None,
                ...,
            ):
                strata.setdefault(stratum, Counter())[span["essay_id"]] += 1
    assert {folds[essay_id] for essay_id in strata[...]} == set(range(n_folds))
    for stratum, counts in strata.items():
        total = counts.total()
        largest, second_largest = (*sorted(counts.values(), reverse=True), 0)[:2]
        if largest <= 0.15 * total:
            tolerance = (0.02 if stratum is ... else 0.04) * total + 3 * second_largest
            for fold in range(n_folds):
                fold_size = sum(
                    n for essay_id, n in counts.items() if folds[essay_id] == fold
                )
                assert abs(fold_size - total / n_folds) <= tolerance, (
                    stratum,
                    fold,
                    fold_size,
                    total,
                )


def softmax(logits) -> np.ndarray:
    exp_logits = np.exp(np.asarray(logits) - np.max(logits))
    return exp_logits / exp_logits.sum()


@cache
def embedding_matrix(tables: InputTables) -> np.ndarray:
    matrix = np.zeros((40000, 16))
    for row in tables["token_embeddings"]:
        matrix[row["token_id"]] = row["embedding"]
    return matrix


def compute_mean_embedding(
    tables: InputTables, sample: Sample, max_len: int = 1024
) -> np.ndarray:
    return embedding_matrix(tables)[sample.framed(max_len)].mean(axis=0)


def compute_logits(head: dict, embedding: np.ndarray) -> np.ndarray:
    return np.array(head["output_weight"]) @ embedding + head["output_bias"]


def compute_head_scores(tables: InputTables, part: str):
    """Yield (sample, fold, class probabilities) for each sample and stored classifier head."""
    heads = tables["head_weights"]
    for sample in samples(tables, part):
        embedding = compute_mean_embedding(tables, sample)
        yield from (
            (sample, head["fold"], softmax(compute_logits(head, embedding)))
            for head in heads
        )


def get_valid_hidden_states(
    tables: InputTables,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    valid_states = {}
    for span_id, vectors, mask in (row.values() for row in tables["token_states"]):
        if (
            None not in (vectors, mask)
            and len(vectors) == len(mask)
            and np.isfinite(vectors).all()
        ):
            valid_states[span_id] = np.reshape(vectors, (-1, 16)), np.array(
                mask, dtype=bool
            )
    return valid_states


def mean_pool_states(tables: InputTables) -> dict[str, np.ndarray]:
    return {
        span_id: vectors[mask].sum(axis=0) / max(mask.sum(), 1)
        for span_id, (vectors, mask) in get_valid_hidden_states(tables).items()
    }


def parse_upload_records(uploads: list[dict]) -> list[tuple[str, tuple]]:
    """Return (file name, fields) for each valid record, from lowest to highest precedence."""
    records = []
    for upload in sorted(
        uploads, key=lambda row: (row["received_at"], row["file_name"])
    ):
        text = upload["csv_text"].encode().decode("utf-8-sig")
        for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]:
            if len(fields) == 5 and fields[0]:
                records.append(
                    (upload["file_name"], tuple(field or None for field in fields))
                )
    return records


def upsert_uploaded_spans(tables: InputTables) -> dict[str, tuple]:
    """Upsert uploads into the training spans, returning columns and source file name by span ID."""
    existing_spans = {
        span["discourse_id"]: (*span.values(), None) for span in tables["train_spans"]
    }
    records = parse_upload_records(tables["span_uploads"])
    return existing_spans | {
        fields[0]: (*fields, file_name) for file_name, fields in records
    }


def compute_class_prior_loss(train: list[Sample], valid: list[Sample]) -> float:
    """Return the log loss on ``valid`` of a baseline that predicts the class priors of ``train``."""
    class_counts = Counter(sample.label for sample in train)
    return -sum(
        math.log(class_counts[sample.label] / len(train)) for sample in valid
    ) / len(valid)
