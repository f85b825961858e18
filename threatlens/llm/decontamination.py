"""Benchmark decontamination with suffix arrays over shards of the training text.

A shard is a batch of documents as one row of word numbers with a sorted array of its
suffixes. Each distinct passage of benchmark words is found in a shard by binary search,
for all passages at once; neighbouring finds join to the longest verbatim matches.

Only words of the benchmark have numbers. Any other word ends the suffixes before it, as
no passage can go on there. Runs of known words that are shorter than the shortest passage
are left out, and suffixes are sorted no deeper than a passage is long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.encoding import byte_batches
from threatlens.llm.frames import add_columns, written
from threatlens.llm.words import alphanumeric_words, utf8_texts

WINDOW = 10
BLOCK_BYTES = 4 << 20  # as passages, a block takes about a hundred times its size on the driver
SHARD_BYTES = 8 << 20
FOUND = ("n_words long, n_hit long, items array<string>, "
         "matches array<struct<item_id:string,item_word:int,word:int,n_words:int>>")


class Passages:
    """The distinct windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        places: dict[tuple[int, ...], set[tuple[str, int]]] = defaultdict(set)
        for item, text in items:
            words = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in alphanumeric_words(text)]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                places[tuple(words[at:at + window])].add((item, at))
        self.places = [sorted(held) for held in places.values()]
        self.widths = np.array([len(words) for words in places], np.int64)
        self.words = np.zeros((len(places), window), np.int64)
        for row, words in enumerate(places):
            self.words[row, :len(words)] = words


def suffix_order(words: np.ndarray, depth: int, least: int = 1) -> np.ndarray:
    """Places in runs of `least` known words (over 0) or more, by the `depth` words there.

    Ranks by single words are doubled to ranks by 2, 4, 8, ... words.
    """
    rank, length = words.astype(np.int64), 1
    unknown = np.concatenate([[-1], np.flatnonzero(words == 0), [len(words)]])
    starts = np.flatnonzero(words)
    run = np.searchsorted(unknown, starts)
    starts = starts[unknown[run] - unknown[run - 1] > least]
    while len(starts):
        after = np.zeros(len(rank), np.int64)
        if length < depth:
            after[:-length or None] = rank[length:]
        key = rank[starts] * (rank.max(initial=0) + 1) + after[starts]
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.concatenate([[1], 1 + np.cumsum(sorted_key[1:] != sorted_key[:-1])])
        length *= 2
        if length >= depth or new[-1] == len(order):
            return starts[order]
        rank = np.zeros(len(rank), np.int64)
        rank[starts[order]] = new
    return starts


def find_passages(words: np.ndarray, order: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one place in `order` of the suffixes that start with each passage.

    Word by word, a binary search over all passages narrows the range that still agrees.
    """
    low, high = np.zeros(len(passages.widths), np.int64), np.full(len(passages.widths), len(order), np.int64)
    padded = np.concatenate([words, np.zeros(passages.words.shape[1], words.dtype)])
    for at in range(passages.words.shape[1]):
        open_ = np.flatnonzero((low < high) & (passages.widths > at))
        if not len(open_):
            break
        wanted = passages.words[open_, at]
        bounds = []
        for least in (wanted, wanted + 1):
            left, right = low[open_], high[open_]
            while (left < right).any():
                middle = (left + right) // 2
                less = padded[order[np.minimum(middle, len(order) - 1)] + at] < least
                going = left < right
                left = np.where(going & less, middle + 1, left)
                right = np.where(going & ~less, middle, right)
            bounds.append(left)
        low[open_], high[open_] = bounds
    return low, high


def search_shard(texts: list[bytes], passages: Passages) -> Iterator[tuple[int, list[dict], list[str]]]:
    """For each text: number of words, longest verbatim matches, ids of the items found."""
    split = [alphanumeric_words(text) for text in texts]
    ends = np.cumsum([len(words) + 1 for words in split])  # a 0 after each text keeps matches inside it
    starts = ends - [len(words) + 1 for words in split]
    words = np.zeros(int(ends[-1]), np.int64)
    for start, held in zip(starts, split, strict=True):
        words[start:start + len(held)] = np.fromiter(map(passages.numbers.get, held, repeat(0)), np.int64, len(held))
    del split
    order = suffix_order(words, passages.words.shape[1], passages.widths.min(initial=1 << 30))
    low, high = find_passages(words, order, passages)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    at = order[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)]
    by_place = np.lexsort((which, at))
    at, which = at[by_place], which[by_place]
    cuts = np.searchsorted(at, [*starts, ends[-1]])
    for start, end, first, last in zip(starts, ends, cuts[:-1], cuts[1:], strict=True):
        found = which[first:last]
        items = {item for row in np.unique(found).tolist() for item, _ in passages.places[row]}
        yield int(end - start - 1), longest_matches(at[first:last] - start, found, passages), sorted(items)


def longest_matches(at: np.ndarray, which: np.ndarray, passages: Passages) -> list[dict]:
    """Finds at consecutive words that are also consecutive in an item, as one match each, for
    every item and place that has the passage."""
    matches, open_ = [], {}
    for word, row in zip(at.tolist(), which.tolist(), strict=True):
        width = int(passages.widths[row])
        for item, item_word in passages.places[row]:
            match = open_.get((item, item_word - word))
            if match and match["word"] + match["n_words"] == word + width - 1:
                match["n_words"] += 1
            else:
                match = {"item_id": item, "item_word": item_word, "word": word, "n_words": width}
                open_[item, item_word - word] = match
                matches.append(match)
    return matches


def covered(matches: list[dict]) -> int:
    """Number of words that lie in any of the matches."""
    total = upto = 0
    for match in sorted(matches, key=lambda match: match["word"]):
        end = match["word"] + match["n_words"]
        total += max(0, end - max(upto, match["word"]))
        upto = max(upto, end)
    return total


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items with text, in blocks of about `block_bytes`; each block fits the driver."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    for k in range(n):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [(row.item, row.text.encode()) for row in block.toLocalIterator()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`docs` with what its column `text` shares with the benchmark's items.

    A window is `window` consecutive words of an item; an item of fewer is one window. Words
    are runs of letters, digits and characters outside ASCII, A-Z in lower case. Adds
    n_words, n_hit (words inside a window's occurrence), items (ids of the items found, as
    sorted strings), matches (longest verbatim matches, with every item and place in it that
    has the passage) and contaminated. Null and empty texts have no words; items without id or
    words find nothing. Input columns with these names are replaced.

    The benchmark reaches the tasks in blocks of `block_bytes`, however large it is.
    """
    out = docs
    for k, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        passages = docs.sparkSession.sparkContext.broadcast(Passages(items, window))
        out = _search(written(out, "contamination") if k else out, passages, first=k == 0)
    return out.withColumn("contaminated", F.col("n_hit") > 0)


def _search(docs: DataFrame, passages: Broadcast, first: bool) -> DataFrame:
    """Adds what one block of the benchmark finds to what the blocks before it found."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
        for batch in batches:
            texts = (text or b"" for text in utf8_texts(batch.column("text")))
            found = [row for shard in byte_batches(texts, SHARD_BYTES) for row in search_shard(shard, passages.value)]
            sizes, matches, items = zip(*found, strict=True) if found else ((), (), ())
            if not first:
                matches = [a + b for a, b in zip(batch.column("matches").to_pylist(), matches, strict=True)]
                items = [sorted({*a, *b}) for a, b in zip(batch.column("items").to_pylist(), items, strict=True)]
            yield batch, [sizes, [covered(held) for held in matches], items, matches]

    return add_columns(docs, FOUND, search)
