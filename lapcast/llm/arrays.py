"""NumPy views of the Arrow batches that tasks receive."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` with about ``size`` bytes of the non-null ``column``. A row is never cut."""
    for batch in batches:
        block_of_row = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // size
        )
        starts = np.flatnonzero(run_start_mask(block_of_row))
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)


def flatten_to_bytes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null ``texts`` end to end, and the offsets at which each begins and the last one ends."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive byte ``offsets``, without copying."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of the texts in ``data`` starts and ends."""
    in_word = ~is_whitespace(data)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[:-1] & in_word[1:]
    continues[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues[:-1]),
        np.flatnonzero(in_word & ~continues[1:]) + 1,
    )


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """For each position up to the end, the next eight bytes as a number that sorts as they do. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where a run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index ``i`` repeated ``counts[i]`` times, and beside it the numbers from 0 to ``counts[i] - 1``."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class RollingHash:
    """Polynomial hashes, modulo 2**64, of all windows of a sequence of up to ``capacity`` values."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, capacity: int):
        self.powers = np.cumprod(np.full(capacity, self.BASE, np.uint64))
        self.inverse_powers = np.cumprod(
            np.full(capacity, pow(self.BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, values: np.ndarray, length: int) -> np.ndarray:
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        windows = sums[length:] - sums[:-length]
        return mix_hash64(windows * self.inverse_powers[: len(windows)])
