"""Peak memory stays bounded regardless of batch size. All test texts are synthetic."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from spanlab.functions import ragged, tokens
from spanlab.functions.tokens import PIECE_BPE, encode_texts, load_encoder
from spanlab.sources import csv_scan
from spanlab.sources.csv_splits import summarize_split
from tests import plain

MB = 2**20


def measure_peak_memory(func: Callable) -> tuple:
    """Call `func` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tokenizing_large_batch_uses_bounded_memory():
    distinct_texts = ["", "A bus is a help to a town. " * 200, "Fares fell."]
    texts = pa.array(distinct_texts * 3000)
    encoder = load_encoder(PIECE_BPE)
    (ids, offsets), peak = measure_peak_memory(
        lambda: encode_texts(texts, encoder, PIECE_BPE)
    )
    expected = [plain.piece_ids(text) for text in distinct_texts]
    assert np.array_equal(ids, np.tile(sum(expected, ()), 3000))
    assert np.diff(offsets).tolist() == list(map(len, expected)) * 3000
    assert peak < 24 * MB


def test_encoder_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(ragged, "PIECE_BYTES", 50)
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    texts = [f"Line {n} has {n % 7} stops." for n in range(100)]
    ids, offsets = encode_texts(pa.array(texts), load_encoder(PIECE_BPE), PIECE_BPE)
    assert list(map(tuple, np.split(ids, offsets[1:-1]))) == list(
        map(plain.piece_ids, texts)
    )


def make_long_sequences() -> pa.Array:
    """Build 5,000 packed sequences, each containing token ids 0 to 999."""
    ids = np.tile(np.arange(1000, dtype=PIECE_BPE.id_type), 5000)
    return ragged.to_packed_column(ids, np.arange(5001) * 1000)


def test_summarizing_large_csv_split_uses_bounded_memory():
    content = b'1,"a ""b""\r\nc",de\n' * 900_000
    outcomes, peak = measure_peak_memory(
        lambda: summarize_split(pa.BufferReader(content), 0, len(content))
    )
    assert outcomes[0] == (0, 900_000, 0)
    assert peak < 24 * MB


def test_parsing_many_short_records_uses_bounded_memory(tmp_path):
    (path := tmp_path / "scores.csv").write_text(
        "id,a,b,c\n" + "s1,0.2,0.3,0.5\n" * 150_000
    )
    full_range = csv_scan.RecordRange(path.as_uri())
    header = ["id", "a", "b", "c"]
    n_records, peak = measure_peak_memory(
        lambda: sum(
            map(len, csv_scan._iter_validated_batches(full_range, header, None))
        )
    )
    assert n_records == 150_000
    assert peak < 16 * MB
