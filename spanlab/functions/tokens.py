"""Vocabulary definitions and the vectorized tokenization UDF."""

import os
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spanlab.functions import ragged
from spanlab.sources.vocabulary_files import (
    compute_digest,
    read_vocabulary_file,
    broadcast_vocabulary,
)

# Maps each text to its packed token ids.
Encoder = Callable[[list[str]], list[bytes]]

# The encoder cache is cleared above this size. Each entry costs ENTRY_BYTES plus its text and ids.
CACHE_BYTES = 2**24
ENTRY_BYTES = 128


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece ``.model`` or ``tokenizers`` ``.json`` file and its special token ids.

    ``file`` is a URI, an absolute path, or a file name under ``TOKENIZER_DIR``; executors do not
    need a local copy. ``size`` is the vocabulary size. Set ``wordwise`` only if no token spans a
    word and the following space; each distinct word is then encoded once per task, which is
    several times faster and produces the same ids. If ``digest`` is set, a file whose content
    does not match it is rejected.
    """

    file: str
    size: int
    start_id: int
    end_id: int
    pad_id: int
    wordwise: bool = False
    digest: str | None = None

    def content(self) -> bytes:
        return read_vocabulary_file(self.file, self.digest)

    def pinned(self) -> "Vocabulary":
        """Return a copy pinned to the file's current digest. Store it alongside token ids."""
        return replace(self, digest=compute_digest(self.content()))

    @property
    def is_sentencepiece(self) -> bool:
        return self.file.endswith(".model")

    @property
    def n_ids(self) -> int:
        """The maximum token id plus one, including special and padding tokens."""
        return max(self.size - 1, self.start_id, self.end_id, self.pad_id) + 1

    @property
    def id_type(self) -> np.dtype:
        """The little-endian dtype of packed ids: uint16 if all ids fit, otherwise int32."""
        return np.dtype("<u2" if self.n_ids <= 2**16 else "<i4")


PIECE_BPE = Vocabulary("piece_bpe_32k.model", 32000, 1, 2, 32000, wordwise=True)
BYTE_BPE = Vocabulary("byte_bpe_50k.json", 50257, 50256, 50256, 50257, wordwise=True)
WORD_BPE = Vocabulary("word_bpe_49k.json", 49408, 49406, 49407, 49408, wordwise=True)
VOCABULARIES = {
    vocabulary.file: vocabulary for vocabulary in (PIECE_BPE, BYTE_BPE, WORD_BPE)
}

# The special tokens that start and end a sequence, in order of preference.
START_TOKENS = ("<s>", "<|startoftext|>", "[CLS]")
END_TOKENS = ("</s>", "<|endoftext|>", "[SEP]")


def read_vocabulary(file: str, **stated: int) -> Vocabulary:
    """Read the size and special token ids from a file, validating ``stated`` fields against them.

    If neither the file nor ``stated`` defines them, the start id defaults to the end id and the
    padding id to the first unused id. The result is pinned to the file's digest.
    """
    tokenizer = _open_tokenizer(file, content := read_vocabulary_file(file))
    if file.endswith(".model"):
        size = tokenizer.vocab_size()
        start_id = tokenizer.bos_id()
        end_id = tokenizer.eos_id()
        pad_id = tokenizer.pad_id()
    else:
        added_tokens = tokenizer.get_added_tokens_decoder()
        special_ids = {
            token.content: idx for idx, token in added_tokens.items() if token.special
        }
        size = tokenizer.get_vocab_size()
        pad_id = (tokenizer.padding or {}).get("pad_id", -1)
        start_id, end_id = (
            next(
                (special_ids[token] for token in candidates if token in special_ids), -1
            )
            for candidates in (START_TOKENS, END_TOKENS)
        )
    file_fields = {
        "size": size,
        "start_id": start_id,
        "end_id": end_id,
        "pad_id": pad_id,
    }
    declared = {name: value for name, value in file_fields.items() if value >= 0}
    for name, value in stated.items():
        if declared.setdefault(name, value) != value:
            raise ValueError(f"{name} of {file} is {declared[name]}, not {value}")
    if "end_id" not in declared:
        raise ValueError(
            f"{file} has none of the end tokens {END_TOKENS}; state its end_id"
        )
    defaults = {
        "start_id": declared["end_id"],
        "pad_id": size,
        "digest": compute_digest(content),
    }
    return Vocabulary(file, **defaults | declared, wordwise=file in VOCABULARIES)


def tokenize(
    text: Column | str, vocabulary: Vocabulary, keep: int | None = None
) -> Column:
    """Encode non-null text without special tokens, returning a struct of packed ``ids`` and ``n``.

    The whole text is always encoded and ``n`` is its full token count. ``keep`` only limits how
    many leading ids are returned, for callers that would truncate the sequence anyway.
    """
    vocabulary_broadcast = broadcast_vocabulary(vocabulary.content())

    @arrow_udf("ids binary, n int")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(vocabulary, vocabulary_broadcast.value)
        for texts in batches:
            ids, offsets = encode_texts(texts, encoder, vocabulary)
            packed_ids = ragged.to_packed_column(ids, offsets)
            if keep is not None:
                packed_ids = pc.binary_slice(packed_ids, 0, keep * ids.itemsize)
            counts = pa.array(np.diff(offsets), pa.int32())
            yield pa.StructArray.from_arrays([packed_ids, counts], ["ids", "n"])

    return token_ids(text)


def load_encoder(vocabulary: Vocabulary, content: bytes | None = None) -> Encoder:
    """Return an encoder that caches token ids per word, up to ``CACHE_BYTES``."""
    encode, format_char = (
        _load_list_encoder(vocabulary, content),
        vocabulary.id_type.char,
    )
    cache, cached_bytes = {}, 0

    def encode_with_cache(words: list[str]) -> list[bytes]:
        nonlocal cached_bytes
        if cached_bytes > CACHE_BYTES:
            cache.clear()
            cached_bytes = 0
        cache_misses = [word for word in words if word not in cache]
        for word, ids in zip(cache_misses, encode(cache_misses)):
            cache[word] = packed_ids = struct.pack(f"<{len(ids)}{format_char}", *ids)
            cached_bytes += len(word) + len(packed_ids) + ENTRY_BYTES
        return [cache[word] for word in words]

    return encode_with_cache


def encode_texts(
    texts: pa.Array, encoder: Encoder, vocabulary: Vocabulary
) -> ragged.RaggedArray:
    """Encode a batch of texts to token ids, processing it in chunks to bound working memory."""
    if texts.null_count:
        raise ValueError("cannot tokenize a null text; screen the rows first")
    encoded = [
        _encode_chunk(chunk, encoder, vocabulary) for chunk in ragged.pieces(texts)
    ]
    return ragged.read_packed(pa.concat_arrays(encoded), vocabulary.id_type)


def _load_list_encoder(
    vocabulary: Vocabulary, content: bytes | None
) -> Callable[[list[str]], list[list[int]]]:
    """Load a single-threaded batch encoder, since Spark already runs one task per core."""
    tokenizer = _open_tokenizer(vocabulary.file, content or vocabulary.content())
    if vocabulary.is_sentencepiece:
        return lambda texts: tokenizer.encode(texts, num_threads=1)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_chunk(
    texts: pa.Array, encoder: Encoder, vocabulary: Vocabulary
) -> pa.BinaryArray:
    """Return packed ids for a chunk of texts, encoding each distinct word or text only once."""
    if vocabulary.wordwise:
        parts, part_offsets = _split_words(
            texts, drop_space=vocabulary.is_sentencepiece
        )
    else:
        parts = texts
        part_offsets = np.arange(len(texts) + 1)
    dict_array = parts.dictionary_encode()
    words = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = pa.array(encoder(words), pa.binary()).take(dict_array.indices)
    ids, offsets = ragged.read_packed(encoded, vocabulary.id_type)
    return ragged.to_packed_column(ids, offsets[part_offsets])


def _open_tokenizer(file: str, content: bytes) -> SentencePieceProcessor | Tokenizer:
    """Load a SentencePiece or Hugging Face tokenizer based on the file extension."""
    if file.endswith(".model"):
        return SentencePieceProcessor(model_proto=content)
    return Tokenizer.from_buffer(content)


def _split_words(texts: pa.Array, drop_space: bool) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each interior space that follows a printable, non-space ASCII character.

    Returns the words and the index of each text's first word. ``drop_space`` removes the space at
    each split, which is needed for SentencePiece because it prepends a space to its input.
    """
    _, offset_buffer, data_buffer = pa.concat_arrays(
        [texts.cast(pa.large_string())]
    ).buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, text_offsets[-1])
    non_empty = np.diff(text_offsets) > 0
    first_bytes = text_offsets[:-1][non_empty]
    last_bytes = text_offsets[1:][non_empty] - 1

    is_delimiter = data == ord(" ")
    is_delimiter[1:] &= (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    is_delimiter[first_bytes] = is_delimiter[last_bytes] = False
    is_start = is_delimiter.copy()
    is_start[first_bytes] = True
    starts = np.flatnonzero(is_start)

    offsets = np.append(starts, len(data))
    if drop_space:
        offsets[1:] -= np.cumsum(is_delimiter[starts])
        data = data[~is_delimiter]
    words = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return words, np.searchsorted(starts, text_offsets)
