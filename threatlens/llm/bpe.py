"""Byte-pair encoding of texts with an index of pairs, and decoding.

Texts are cut at spaces. The pieces that a task has not met yet are encoded together: the
tokenizer's own rules normalize them and cut them into words, and an index maps each pair of
neighbouring symbols to all its places in these words. The merges that have places are applied
in the order of their ranks; each merge removes its pair from the index and adds the pairs that
it makes. In a trained vocabulary a merge comes after those that make its parts, so no rank
has to be visited twice.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threatlens.llm.encoding import as_bytes, byte_batches
from threatlens.llm.frames import add_columns

KNOWN_PIECES, KNOWN_WORDS = 300_000, 400_000
BATCH_BYTES, ROWS = 2 << 20, 1000
BETWEEN_WORDS, MERGED = -1, -2


class PairEncoder:
    """Encodes texts with the vocabulary and merges of a file of the tokenizers library."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        model = stated["model"]
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("byte_fallback"):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")
        own = Tokenizer.from_file(path)
        self.normalizer, self.pre_tokenizer, self.decoder = own.normalizer, own.pre_tokenizer, own.decoder
        self.drops_spaces = [word for word, _ in self.pre_tokenizer.pre_tokenize_str("a b")] == ["a", "b"]
        self.ids, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.size = max(self.ids.values()) + 1
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self.ranks = {a * self.size + b: rank for rank, (a, b, _) in enumerate(self.merges)}
        made = {new: rank for rank, (_, _, new) in enumerate(self.merges)}
        if len(made) < len(self.merges) or any(max(made.get(a, -1), made.get(b, -1)) >= made[new] for a, b, new in self.merges):
            raise ValueError(f"the merges of {path} do not follow those that make their parts")
        self.added = {token["content"]: token["id"] for token in stated["added_tokens"]}
        if any(token[rule] for token in stated["added_tokens"] for rule in ("normalized", "lstrip", "rstrip", "single_word")):
            raise ValueError(f"{path} has added tokens that match more than their own text")
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.tokens = {number: token for token, number in (self.ids | self.added).items()}
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [text.replace("\n", " ").split(" ") for text in texts] if self.drops_spaces else [[text] for text in texts]
        new = {piece for pieces in cut for piece in pieces if piece not in self.known}
        self.known |= self._encode_pieces(new)
        found = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        if len(self.known) > KNOWN_PIECES:
            for piece in new:
                del self.known[piece]
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """The text of `ids`; without a decoder in the file, their tokens joined by spaces."""
        tokens = map(self.tokens.__getitem__, ids)
        return self.decoder.decode(list(tokens)) if self.decoder else " ".join(tokens)

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        odd = {piece for piece in pieces if not self.drops_spaces or len(piece.split()) != 1
               or self.split and self.split.search(piece)}
        plans: dict[str, list[str | bytes]] = {}
        for piece in odd:
            plan = plans[piece] = []
            for part in self.split.split(piece) if self.split else [piece]:
                if part in self.added:
                    plan.append(as_bytes([self.added[part]]))
                elif part:
                    plan += [word for word, _ in self._words(part)[1]]
        plain = [piece for piece in pieces if piece not in odd]
        text, words = self._words(" ".join(plain))
        ends = np.cumsum([len(piece) + 1 for piece in text.split(" ")]) if plain else []
        owners = np.searchsorted(ends, [start for _, (start, _) in words], "right")
        plans |= {piece: [] for piece in plain}
        for owner, (word, _) in zip(owners.tolist(), words, strict=True):
            plans[plain[owner]].append(word)
        known = self.known_words
        new = {word for plan in plans.values() for word in plan if word.__class__ is str and word not in known}
        known |= self._encode_words(list(new))
        coded = {piece: b"".join([known[step] if step.__class__ is str else step for step in plan]) for piece, plan in plans.items()}
        if len(known) > KNOWN_WORDS:
            for word in new:
                del known[word]
        return coded

    def _words(self, text: str) -> tuple[str, list[tuple[str, tuple[int, int]]]]:
        """The normalized text, and its words with their places."""
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return text, self.pre_tokenizer.pre_tokenize_str(text)

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, by merging all places of a pair at once."""
        symbols, ids, suffix = [BETWEEN_WORDS], self.ids, self.suffix
        for word in words:
            symbols += [ids[symbol] for symbol in word[:-1]]
            symbols += ids[word[-1] + suffix], BETWEEN_WORDS
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank_of, merges, size, places = self.ranks.get, self.merges, self.size, {}
        row = np.array(symbols)
        pairs = np.where((row[:-1] >= 0) & (row[1:] >= 0), row[:-1] * size + row[1:], -1)
        for at, rank in enumerate(map(rank_of, pairs.tolist())):
            if rank is not None:
                places.setdefault(rank, []).append(at)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, new = merges[rank]
            for at in places.pop(rank):
                other = after[at]
                if symbols[at] != left or symbols[other] != right:
                    continue  # a place that overlaps was merged
                symbols[at], symbols[other] = new, MERGED
                follower, leader = after[other], before[at]
                after[at], before[follower] = follower, at
                for place, first, second in ((leader, symbols[leader], new), (at, new, symbols[follower])):
                    if first >= 0 and second >= 0 and (made := rank_of(first * size + second)) is not None:
                        if made in places:
                            places[made].append(place)
                        else:
                            places[made] = [place]
                            heapq.heappush(active, made)
        row = np.array(symbols)
        row = row[row != MERGED]
        data, ends = row.astype("<u4").tobytes(), (4 * np.flatnonzero(row == BETWEEN_WORDS)).tolist()
        return {word: data[start + 4:end] for word, start, end in zip(words, ends, ends[1:], strict=False)}


@lru_cache(maxsize=2)
def pair_encoder(path: str) -> PairEncoder:
    """One encoder for all tasks that a Python worker runs, so that they share known pieces."""
    return PairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", decoded: bool = False) -> DataFrame:
    """`docs` with n_tokens and ids (little-endian unsigned 32-bit integers) in place of whole texts.

    `tokenizer` is the path of a vocabulary file, there on every machine. No special tokens are
    added; their strings inside texts become their ids. A null text has no ids. With `decoded`,
    the column of that name holds the text that the ids decode to. Input columns with the names
    of new ones are replaced.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        encoder = pair_encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch, ids = whole.slice(at, ROWS), []
                for part in byte_batches(pc.fill_null(batch.column(text), "").to_pylist(), BATCH_BYTES):
                    ids += encoder.encode(part)
                texts = [[encoder.decode(np.frombuffer(held, "<u4").tolist()) for held in ids]] if decoded else []
                yield batch, [[len(held) // 4 for held in ids], ids, *texts]

    return add_columns(docs, "n_tokens long, ids binary" + ", decoded string" * decoded, encode, replaced=[text])


def decode_ids(coded: DataFrame, tokenizer: str) -> DataFrame:
    """`coded` with `decoded`, the text of its column `ids` with special tokens kept."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        encoder = pair_encoder(tokenizer)
        for batch in batches:
            yield batch, [[encoder.decode(np.frombuffer(ids or b"", "<u4").tolist()) for ids in batch.column("ids").to_pylist()]]

    return add_columns(coded, "decoded string", decode)
