"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def find_repeated_positions(
    items: Sequence, length: int, is_repeat: Callable
) -> set[int]:
    starts = [
        start
        for start, window in enumerate(sliding_windows(items, length))
        if is_repeat(window)
    ]
    return {pos for start in starts for pos in range(start, start + length)}


def without_repeated_bytes(
    texts: Sequence[str | None], length: int
) -> list[tuple[int, int, bytes]]:
    """Return the removed byte count, the removed span count and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        window for data in encoded for window in sliding_windows(data, length)
    )
    results = []
    for data in encoded:
        removed = find_repeated_positions(
            data, length, lambda window: counts[window] > 1
        )
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        results.append(
            (len(removed), sum(pos - 1 not in removed for pos in removed), remaining)
        )
    return results


def without_earlier_passages(rows: Sequence[Sequence], length: int) -> list[list[str]]:
    """Return the words of each (id, text) row after removing passages that occur in a document with a lower id."""
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in sliding_windows(tuple(words(text)), length):
            first_doc_ids.setdefault(window, doc_id)

    def remove_passages(doc_id: int | None, doc_words: tuple[str, ...]) -> list[str]:
        removed = find_repeated_positions(
            doc_words,
            length,
            lambda window: doc_id is not None and first_doc_ids[window] < doc_id,
        )
        return [word for pos, word in enumerate(doc_words) if pos not in removed]

    return [remove_passages(doc_id, tuple(words(text))) for doc_id, text, *_ in rows]


def quality_counts(text: str | None) -> tuple[int, ...]:
    doc_words = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(sliding_windows(doc_words, 3))
    repeated = find_repeated_positions(
        doc_words, 3, lambda window: trigram_counts[window] > 1
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(
    text: str | None, shingle_size: int, weight_fn: Callable[[bytes], int] = lambda _: 1
) -> int:
    doc_words = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(ngram).encode()
        for ngram in sliding_windows(doc_words, min(shingle_size, len(doc_words)))
        if ngram
    ]
    weighted_hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), weight_fn(shingle))
        for shingle in shingles
    ]
    set_bits = [
        bit
        for bit in range(64)
        if sum(
            weight if digest >> bit & 1 else -weight
            for digest, weight in weighted_hashes
        )
        > 0
    ]
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    distinct = set(fingerprints)
    return [
        (left, right)
        for left in distinct
        for right in distinct
        if 0 < hamming_distance(left, right) <= radius
    ]
