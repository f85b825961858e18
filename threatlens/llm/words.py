"""Words of texts as bytes and as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: A-Z in lower case; everything but 0-9, a-z and bytes of other characters becomes a space.
ALPHANUMERIC = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of 0-9, a-z and characters outside ASCII, with A-Z in lower case."""
    return text.translate(ALPHANUMERIC).split()


def spaced_words(text: bytes) -> list[bytes]:
    """What ASCII white space separates, with A-Z in lower case."""
    return text.lower().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def utf8_texts(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow string column as UTF-8."""
    for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()):
        yield value.as_py()


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of `n` consecutive words; fewer words make one run, none makes none."""
    if not len(words):
        return words
    runs = max(1, len(words) - n + 1)
    total = np.zeros(runs, np.uint64)
    for i in range(min(n, len(words))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + runs]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))
