"""Token ids of texts by a tokenizer file, with repeated pieces of text encoded once.

Byte-level BPE never joins what stands before a single space between two other
characters with what follows it. Texts are split there, and each distinct piece goes
through the tokenizers library once; natural text repeats most of its pieces.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import AnyStr

PUNCTUATION = ".,;:!?"
CACHED_PIECES = 800_000
BATCH_BYTES = 1 << 20
SPACE_FIRST, SPACE_LAST = re.compile(r" \s"), re.compile(r"[^\S ] ")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_batches(pieces: Iterable[AnyStr], size: int = BATCH_BYTES) -> Iterator[list[AnyStr]]:
    """Lists of pieces whose lengths come to `size` at most; a longer piece is alone."""
    batch, held = [], 0
    for piece in pieces:
        if batch and held + len(piece) > size:
            yield batch
            batch, held = [], 0
        batch.append(piece)
        held += len(piece)
    if batch:
        yield batch


class PieceEncoder:
    """Makes `value(ids)` of pieces of text and adds the values up to those of texts.

    `value` is `len` for counts, or makes bytes of ids; `+` joins values. The cache of
    pieces is bounded: when full, it keeps what it has, and rarer pieces are encoded anew.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.known: dict[str, object] = {}
        kind = self.tokenizer.pre_tokenizer
        self.splits = self.tokenizer.normalizer is None and type(kind).__name__ == "ByteLevel" and not kind.add_prefix_space

    def encode(self, texts: list[str]) -> list[list]:
        """For each text, the values of its pieces in order."""
        if not self.splits:
            return [[self.value(ids)] for ids in self._ids(texts)]
        cut = [safe_pieces(text) for text in texts]
        for pieces in cut:
            pieces[0] = " " + pieces[0]
        known = self.known
        values = [list(map(known.get, pieces)) for pieces in cut]
        open_ = [[at for at, value in enumerate(held) if value is None] for held in values]
        added = self._learn({pieces[at] for pieces, places in zip(cut, open_, strict=True) for at in places})
        for pieces, held, places in zip(cut, values, open_, strict=True):
            for at in places:
                held[at] = known[pieces[at]]
        for piece in added[len(added) - max(0, len(known) - CACHED_PIECES):]:
            del known[piece]
        return values

    def _learn(self, new: set[str]) -> list[str]:
        """Adds pieces to the known ones; returns all that it added.

        Pieces stand for themselves with a space before them, as they mostly have; those that
        begin with a space stand for what follows it. A piece that ends in punctuation after a
        letter is the sum of both parts, which byte-level BPE never joins.
        """
        missing, parts = {}, {}
        for piece in new:
            stem = piece.rstrip(PUNCTUATION)
            if len(stem) < len(piece) and stem[-1:].isalpha():
                parts[piece] = stem, " " + piece[len(stem):]
                missing.update(dict.fromkeys(part for part in parts[piece] if part not in self.known))
            else:
                missing[piece] = None
        texts = [piece[1:] if piece[0] == " " else " " + piece for piece in missing]
        for piece, ids in zip(missing, self._ids(texts), strict=True):
            self.known[piece] = self.value(ids)
        for piece, (stem, tail) in parts.items():
            self.known[piece] = self.known[stem] + self.known[tail]
        return [*missing, *parts]

    def _ids(self, texts: Iterable[str]) -> Iterable[list[int]]:
        for batch in byte_batches(texts):
            for encoding in self.tokenizer.encode_batch_fast(batch, add_special_tokens=False):
                yield encoding.ids


@lru_cache(maxsize=2)
def shared_encoder(path: str, value: Callable[[list[int]], object]) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share known pieces."""
    return PieceEncoder(path, value)


def safe_pieces(text: str) -> list[str]:
    """`text` cut at each single space between two characters that are not white space.

    The space that starts each piece but the first is left out. Other spaces stay where
    they are.
    """
    pieces = text.split(" ")
    if not (SPACE_FIRST.search(text) or SPACE_LAST.search(text) or text[:1] == " " or text[-1:] == " "):
        return pieces
    out = pieces[:1]
    for piece in pieces[1:]:
        if piece and out[-1] and not piece[0].isspace() and not out[-1][-1].isspace():
            out.append(piece)
        else:
            out[-1] += " " + piece
    return out


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    row = array("I", ids)
    if sys.byteorder == "big":
        row.byteswap()
    return row.tobytes()
