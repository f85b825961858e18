"""Near-duplicate documents by MinHash, with every link confirmed on whole shingle sets.

1. Each document gets its set of word shingles, and the minima of many universal hashes of
   the set. Documents with equal sets form a class; from here on a class is one node.
2. Classes that agree in all minima of a band share a bucket. In each bucket, classes whose
   signatures agree often enough are joined to families.
3. Within each family, links are decided on the full sets.
4. Components of the links come from alternating large-star and small-star steps.

Buckets and families are compared inside tasks and give one link per member. Large ones are
dealt to blocks, and each pair of blocks is a task's work of its own, so that no group has to
fit one task and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatlens.llm.components import connected_components
from threatlens.llm.frames import sorted_groups, written
from threatlens.llm.words import gram_hashes, spaced_words, utf8_texts, word_hashes

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5  # a pair at 0.75 misses all bands with a chance of 2 in 10,000
PERCENT = 75
BUCKET_BLOCK = 2000
FAMILY_BLOCK = 1_000_000


def shingle_set(text: bytes | None, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; its words as one, if fewer than n."""
    return np.unique(gram_hashes(word_hashes(spaced_words(text or b"")), n))


def set_name(shingles: np.ndarray) -> bytes | None:
    """A hash of a whole set; null for the empty set."""
    return blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


class MinHash:
    """Minima of `count` universal hashes (a * x + b modulo 2**64), their upper 32 bits."""

    def __init__(self, count: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.a = (draw.integers(0, 1 << 63, (count, 1), np.uint64) << np.uint64(1)) | np.uint64(1)
        self.b = draw.integers(0, 1 << 63, (count, 1), np.uint64)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(self.a), ~np.uint64(0))
        for at in range(0, len(shingles), 512):
            np.minimum(least, (self.a * shingles[at:at + 512] + self.b).min(1), out=least)
        return (least >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, shingle_words: int, n_hashes: int) -> DataFrame:
    """Rows (doc_id, text_key, n_shingles, set_id, signature) for all rows of `docs` (doc_id, text, text_key)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = MinHash(n_hashes)
        for batch in batches:
            sizes, ids, signatures = [], [], []
            for text in utf8_texts(batch.column("text")):
                shingles = shingle_set(text, shingle_words)
                sizes.append(len(shingles))
                ids.append(set_name(shingles))
                signatures.append(minima(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                                   pa.array(signatures, pa.binary())], names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, text_key long, n_shingles long, set_id binary, signature binary")


def joined_members(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n members, the first member that links lead to.

    `alike(x, others)` tells which others x is linked with. Only members not yet reached are
    compared, so a group of copies takes few comparisons.
    """
    first, rest = np.arange(n), np.arange(n)
    while len(rest):
        root, reached, rest = rest[0], [rest[0]], rest[1:]
        while reached and len(rest):
            near = alike(reached.pop(), rest)
            first[rest[near]] = root
            reached += rest[near].tolist()
            rest = rest[~near]
    return first


def links_within(members: DataFrame, group: str, blocks: Column, value: str,
                 alike: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]) -> DataFrame:
    """Links (a, b) that join the alike members (node, `value`) of each `group`.

    A group is dealt to `blocks` blocks; every pair of blocks meets in one place.
    """
    own = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    cells = (members.withColumn("_blocks", blocks).withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
             .select(F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("cell"), "node", value))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for table in sorted_groups(batches, "cell"):
            if len(table) > 1:
                nodes = table.column("node").to_numpy()
                first = joined_members(len(nodes), alike(table.column(value).to_pylist()))
                moved = np.flatnonzero(first != np.arange(len(nodes)))
                a.append(nodes[moved])
                b.append(nodes[first[moved]])
            if len(a) >= 10_000:
                yield pa.record_batch([np.concatenate(a), np.concatenate(b)], names=["a", "b"])
                a, b = [], []
        if a:
            yield pa.record_batch([np.concatenate(a), np.concatenate(b)], names=["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(join, "a long, b long").distinct()


def signatures_alike(least: float) -> Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]:
    """Links of signatures that agree in a share of at least `least` of their minima."""
    def of(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        minima = np.frombuffer(b"".join(values), np.uint32).reshape(len(values), -1)
        return lambda x, others: (minima[others] == minima[x]).mean(1) >= least

    return of


def sets_alike(percent: int) -> Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]:
    """Links of sets whose intersection is at least `percent` percent of their union."""
    def of(values: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        sizes = np.array([len(value) // 8 for value in values])
        shingles, items = np.unique(np.frombuffer(b"".join(values), np.uint64), return_inverse=True)
        ends = np.cumsum(sizes)
        state = {"others": np.arange(len(sizes)), "items": items}

        def alike(x: int, others: np.ndarray) -> np.ndarray:
            if len(others) < len(state["others"]) // 2:  # those reached since are needed no more
                keep = np.isin(state["others"], others)
                state["items"] = state["items"][np.repeat(keep, sizes[state["others"]])]
                state["others"] = others
            held = np.zeros(len(shingles), bool)
            held[items[ends[x] - sizes[x]:ends[x]]] = True
            of_others = sizes[state["others"]]
            shared = np.add.reduceat(held[state["items"]], np.cumsum(of_others) - of_others, dtype=np.int64)
            shared = shared[np.searchsorted(state["others"], others)]
            return 100 * shared >= percent * (sizes[others] + sizes[x] - shared)

        return alike

    return of


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Rows (doc_id, text_key, n_shingles, component_id, kept), one for each row of `docs` (doc_id, text).

    Documents are linked if their shingle sets' intersection is `percent` percent of the
    union or more; component_id is the smallest doc_id that links lead to, and that document
    is kept. Texts without words are linked with nothing. Rows that repeat a doc_id
    each go by their own text, which text_key, a hash, tells apart. A row without id finds its equals' component, if they have one, and is
    kept if not. doc_id has to be an integer.
    """
    all_sketches = written(sketches(docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")),
                                    shingle_words, bands * rows), "sketches")
    # a table of its own, so that Spark can split a class of many copies in the joins with it
    # a set is a node of its own, as one doc_id can be the smallest of several
    classes = written(all_sketches.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("owner"))
                      .withColumn("node", F.xxhash64("set_id")), "set-owners")
    owners = classes.select(F.col("set_id").alias("_set"), "node", "owner").where("owner is not null")
    nodes = written(all_sketches.join(owners, (F.col("set_id") == F.col("_set")) & (F.col("doc_id") == F.col("owner")))
                    .select("node", "owner", "set_id", "signature", "n_shingles"), "classes")

    keys = F.array(*(F.xxhash64(F.lit(k), F.substring("signature", 4 * rows * k + 1, 4 * rows)) for k in range(bands)))
    placed = nodes.select("node", F.explode(keys).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = placed.join(shared, "bucket").join(nodes.select("node", "signature"), "node")
    count = bands * rows
    margin = 4 * (percent / 100 * (1 - percent / 100) / count) ** 0.5  # four standard deviations of the estimate
    alike = links_within(members, "bucket", F.ceil(F.col("size") / BUCKET_BLOCK), "signature",
                         signatures_alike(percent / 100 - margin))
    families = written(connected_components(alike), "families").withColumnRenamed("component", "family")

    related = families.join(nodes.select("node", "owner", "set_id", "n_shingles"), "node")
    texts = docs.select(F.col("doc_id").cast("long").alias("owner"), "text").join(related, "owner")
    weights = related.groupBy("family").agg(F.sum("n_shingles").alias("weight"))
    sets = _shingle_sets(texts, shingle_words).join(weights, "family")
    links = links_within(sets, "family", F.ceil(F.col("weight") / FAMILY_BLOCK), "shingles", sets_alike(percent))
    components = connected_components(links).join(owners.select("node", "owner"), "node")
    smallest = written(components.groupBy("component").agg(F.min("owner").alias("smallest")), "smallest-ids")
    components = components.join(smallest, "component").select("node", "smallest")

    return (all_sketches.select("doc_id", "text_key", "n_shingles", "set_id").join(classes, "set_id", "left")
            .join(components, "node", "left")
            .withColumn("component_id", F.coalesce("smallest", "owner", "doc_id"))
            .select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """The sets of the texts that make up `set_id`; a repeated doc_id can have others too."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [shingle_set(text, shingle_words) for text in utf8_texts(batch.column("text"))]
            right = pa.array([set_name(held) == name for held, name in zip(made, batch.column("set_id").to_pylist(), strict=True)])
            rows = pa.record_batch([batch.column("node"), batch.column("family"), pa.array([held.tobytes() for held in made], pa.binary())],
                                   names=["node", "family", "shingles"])
            yield rows.filter(right)

    return (texts.select("node", "family", "set_id", "text")
            .mapInArrow(sets, "node long, family long, shingles binary"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """`docs` with one document of each group of near duplicates, whole rows repeated once."""
    kept = near_duplicates(docs, **options).where("kept").select(F.col("doc_id").alias("_kept"), F.col("text_key").alias("_of")).distinct()
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    stay = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["_kept"]) & (keyed["_text"] == kept["_of"]), "left_semi")
    return stay.dropDuplicates(["doc_id", "_text"]).drop("_text")
