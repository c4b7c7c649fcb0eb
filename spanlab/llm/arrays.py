"""NumPy helpers for tasks: hashing, runs of varying length, and compact integer columns."""

import numpy as np
import zstandard

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_segment_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of such runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each run, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of the runs that make up ``values``; 0 for an empty one."""
    kind = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), kind)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=kind)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


class ByteShuffleCodec:
    """Compresses integers one byte position at a time, so that unused high bytes cost nothing."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._decompressor = zstandard.ZstdDecompressor()

    def pack(self, values: np.ndarray) -> bytes:
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
        stream = self._compressor.compressobj(planes.size)
        parts = []
        for plane in planes:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*parts, stream.flush()])

    def unpack(self, packed: bytes) -> np.ndarray:
        planes = np.frombuffer(self._decompressor.decompress(packed), np.uint8).reshape(
            8, -1
        )
        return np.stack(planes, axis=1).reshape(-1).view("<i8")

    def pack_sorted(self, keys: np.ndarray) -> bytes:
        """Ascending hashes, by their gaps: the denser they lie, the fewer bytes each takes."""
        return self.pack(np.diff(keys, prepend=np.uint64(0)))

    def unpack_sorted(self, packed: bytes) -> np.ndarray:
        return np.cumsum(self.unpack(packed).view(np.uint64))


def split_key_ranges(sorted_keys: np.ndarray, n_ranges: int) -> list[tuple[int, slice]]:
    """Cut the 64-bit hashes into equal ranges; the number and the keys of each occupied one."""
    numbers = ((sorted_keys >> 32) * np.uint64(n_ranges)) >> 32
    cuts = [*np.flatnonzero(run_start_mask(numbers)).tolist(), len(numbers)]
    return [
        (int(numbers[start]), slice(start, end)) for start, end in zip(cuts, cuts[1:])
    ]
