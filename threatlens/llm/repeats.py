"""Passages that repeat across documents, by a sparse suffix array.

Suffixes are kept only where a document's content picks them: at the minimisers of runs of
GRAM words, one at least in every `min_words` words, the same in every copy of a passage.
Those whose first GRAM words stand in one document only are dropped. The others are sorted by
what follows, over all documents, and neighbours from different documents are compared; a
match is extended to the left and right of the run.

In a run that more places share than are compared, like one of a licence, those that agree to
its left may lie far apart. There every passage of `min_words` words around the run is sorted as
a whole: its copies are then neighbours, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatlens.llm.frames import written
from threatlens.llm.words import gram_hashes, spaced_words, utf8_texts, word_hashes

MIN_WORDS = 50
GRAM = 32
NEIGHBOURS = 4
SUFFIX = pa.schema([("gram", pa.int64()), ("right", pa.binary()), ("left", pa.binary()), ("doc_id", pa.int64()), ("at", pa.list_(pa.int32()))])


def minimisers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each window of grams."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(views.argmin(1) + np.arange(len(views)))


def suffix_starts(docs: DataFrame, min_words: int, gram: int) -> DataFrame:
    """Rows (gram, doc_id, at) for the minimisers of every text."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, ids, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
                words = spaced_words(text or b"")
                if len(words) >= min_words:
                    hashes = gram_hashes(word_hashes(words), gram)
                    at = minimisers(hashes, min_words - gram + 1)
                    grams.append(hashes[at])
                    places.append(at)
                    ids.append(np.full(len(at), doc_id))
            yield pa.record_batch([np.concatenate(grams).view(np.int64), np.concatenate(ids), np.concatenate(places).astype(np.int32)],
                                  names=["gram", "doc_id", "at"])

    return docs.mapInArrow(pick, "gram long, doc_id long, at int")


def whole_passages(hashes: np.ndarray, at: np.ndarray, min_words: int, gram: int) -> tuple[list[int], list[np.ndarray]]:
    """Hashes of the passages of `min_words` words that hold a gram at one of the places `at`,
    and where each of them starts."""
    starts = np.unique(at[:, None] - np.arange(min_words - gram + 1))
    starts = starts[(starts >= 0) & (starts + min_words <= len(hashes))]
    if not len(starts):
        return [], []
    passages = gram_hashes(hashes, min_words)[starts].view(np.int64)
    order = np.argsort(passages, kind="stable")
    cuts = np.flatnonzero(np.diff(passages[order])) + 1
    return passages[order][[0, *cuts]].tolist(), np.split(starts[order], cuts)


def with_surroundings(docs: DataFrame, min_words: int, gram: int) -> DataFrame:
    """Suffixes (gram, right, left, doc_id, at) at places of `docs` (doc_id, text, at, crowded).

    `right` and `left` have the hashes, 4 bytes each, of the words after the gram, and of
    those before it from right to left; 0 where the text ends. Places of a document that are
    alike in all three share a row, so that they do not part it from those of other documents.
    For the places `crowded`, the passages around them stand as grams with nothing beside them.
    """
    reach = min_words - gram

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, at, crowded in zip(batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")),
                                                 batch.column("at").to_pylist(), batch.column("crowded").to_pylist(), strict=True):
                hashes = word_hashes(spaced_words(text or b""))
                grams = gram_hashes(hashes, gram)
                own = minimisers(grams, reach + 1)  # a repeated doc_id can have places of other texts
                at, crowded = (own[np.isin(own, places)] for places in (at, crowded))
                near = np.concatenate([np.zeros(reach, np.uint32), (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.zeros(reach, np.uint32)])
                steps = np.arange(reach)
                right, left = near[at[:, None] + reach + gram + steps], near[at[:, None] + reach - 1 - steps]
                alike = {}
                for key in zip(grams[at].view(np.int64).tolist(), map(np.ndarray.tobytes, right),
                               map(np.ndarray.tobytes, left), at.tolist(), strict=True):
                    alike.setdefault(key[:3], []).append(key[3])
                columns = [*map(list, zip(*alike, strict=True))] or [[], [], []]
                passages, starts = whole_passages(hashes, crowded, min_words, gram)
                columns = [held + more for held, more in zip(columns, (passages, [b""] * len(passages), [b""] * len(passages)), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(
                    [*columns, [doc_id] * len(columns[0]), [*alike.values(), *starts]], SUFFIX.types, strict=True)], schema=SUFFIX)

    return docs.mapInArrow(surround, "gram long, right binary, left binary, doc_id long, at array<int>")


def merge_alike(suffixes: pa.Table) -> pa.Table:
    """Sorted suffixes with one row for those of a document that are alike, as rows that repeat a doc_id have them."""
    if len(suffixes) < 2:
        return suffixes
    new = np.ones(len(suffixes), bool)
    new[1:] = np.any([pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)).to_numpy(zero_copy_only=False)
                      for column in (suffixes.column(name).combine_chunks() for name in ("gram", "doc_id", "right", "left"))], axis=0)
    if new.all():
        return suffixes
    places, first = suffixes.column("at").combine_chunks(), np.flatnonzero(new)
    ends = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
    merged = pa.ListArray.from_arrays(pa.array(ends[[*first, -1]], pa.int32()), places.flatten())
    return suffixes.take(first).set_column(suffixes.schema.get_field_index("at"), "at", merged)


def compare_suffixes(suffixes: pa.Table, min_words: int, gram: int) -> pa.Table:
    """Matches (doc_id, start, end, other_id) between sorted suffixes, whole passages among them."""
    whole = pc.equal(pc.binary_length(suffixes.column("right")), 0)
    return pa.concat_tables([compare_neighbours(suffixes.filter(pc.invert(whole)), min_words, gram),
                             compare_neighbours(suffixes.filter(whole), min_words, min_words)])


def compare_neighbours(suffixes: pa.Table, min_words: int, gram: int) -> pa.Table:
    """Matches (doc_id, start, end, other_id) between sorted suffixes and those next to them."""
    n, reach = len(suffixes), min_words - gram
    grams, ids = (suffixes.column(name).to_numpy() for name in ("gram", "doc_id"))
    right, left = (np.frombuffer(b"".join(suffixes.column(name).to_pylist()), np.uint32).reshape(n, reach) for name in ("right", "left"))
    before_most, after_most, partner = np.full(n, -1, np.int64), np.full(n, -1, np.int64), np.zeros(n, np.int64)
    for step in range(1, min(NEIGHBOURS + 1, n)):
        a = np.flatnonzero((grams[step:] == grams[:-step]) & (ids[step:] != ids[:-step]))
        after, before = (((x[a] == x[a + step]) & (x[a] > 0)).cumprod(1).sum(1) for x in (right, left))
        long = after + before >= reach
        a, after, before = a[long], after[long], before[long]
        for one, other in ((a, a + step), (a + step, a)):
            partner[one] = np.where(after_most[one] < 0, ids[other], np.minimum(partner[one], ids[other]))
            before_most[one], after_most[one] = np.maximum(before_most[one], before), np.maximum(after_most[one], after)
    found = np.flatnonzero(after_most >= 0)  # all matches of a suffix hold its gram, so together they are one span
    places = suffixes.column("at").take(found).combine_chunks()
    found, at = np.repeat(found, places.value_lengths().to_numpy()), places.flatten().to_numpy().astype(np.int64)
    return pa.table({"doc_id": ids[found], "start": at - before_most[found],
                     "end": at + gram + after_most[found], "other_id": partner[found]})


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, gram: int = GRAM) -> DataFrame:
    """Passages of `min_words` words or more that stand in several documents.

    `docs` has doc_id (an integer) and text; words are what white space separates, A-Z in
    lower case. Returns doc_id, start (words before the passage), n_words and other_id (a
    document that shares it, or part of it), a row for each passage in each document that has
    it. Passages that touch or overlap are one. What a document repeats within itself alone
    is not reported, and neither are rows without id or text.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    starts = written(suffix_starts(docs, min_words, gram), "suffix-starts")
    shared = (starts.groupBy("gram").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.count("*").alias("size"))
              .where("least < most").select("gram", (F.col("size") > NEIGHBOURS + 1).alias("many")))
    places = (starts.join(shared, "gram").groupBy("doc_id")
              .agg(F.collect_set(F.when(~F.col("many"), F.col("at"))).alias("at"), F.collect_set(F.when(F.col("many"), F.col("at"))).alias("crowded")))
    order = ["gram", "right", "left", "doc_id"]
    suffixes = (with_surroundings(docs.join(places, "doc_id").select("doc_id", "text", "at", "crowded"), min_words, gram)
                .repartitionByRange(*order).sortWithinPartitions(*order))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, head = None, None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            table = merge_alike(new if rest is None else pa.concat_tables([rest, new]))
            if head is None or len(head) <= NEIGHBOURS:  # one more, as the last can go on in the next batch
                head = merge_alike(new if head is None else pa.concat_tables([head, new])).slice(0, NEIGHBOURS + 1)
            rest = table.slice(max(0, len(table) - NEIGHBOURS))
            yield from _both(compare_suffixes(table, min_words, gram), table.slice(0, 0))
        if rest is not None:  # neighbours that the border between two tasks parts
            yield from _both(None, pa.concat_tables([head, rest]))

    found = written(suffixes.mapInArrow(compare, f"doc_id long, start long, end long, other_id long, edge struct<{EDGE}>"), "matches")

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            yield from compare_suffixes(merge_alike(pa.Table.from_batches(held)), min_words, gram).to_batches()

    edges = found.where("edge is not null").select("edge.*").distinct().coalesce(1).sortWithinPartitions(*order)
    matches = (found.where("edge is null").select("doc_id", "start", "end", "other_id")
               .union(edges.mapInArrow(compare_edges, "doc_id long, start long, end long, other_id long")))
    return join_spans(matches)


EDGE = "gram:long,right:binary,left:binary,doc_id:long,at:array<int>"


def _both(matches: pa.Table | None, edges: pa.Table) -> Iterator[pa.RecordBatch]:
    """Matches and suffixes at a task's edges, as rows of one table."""
    edge = pa.struct([(field.name, field.type) for field in edges.schema])
    names = ["doc_id", "start", "end", "other_id"]
    if matches is not None:
        yield from matches.append_column("edge", pa.nulls(len(matches), edge)).to_batches()
    elif len(edges):
        held = pa.StructArray.from_arrays([column.combine_chunks() for column in edges.columns], names=edges.column_names)
        yield pa.record_batch([*(pa.nulls(len(edges), pa.int64()) for _ in names), held], names=[*names, "edge"])


def join_spans(matches: DataFrame) -> DataFrame:
    """Spans of a document that touch or overlap as one."""
    own = Window.partitionBy("doc_id").orderBy("start", "end")
    upto = F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))
    part = F.sum(F.when(F.col("start") <= F.col("upto"), 0).otherwise(1)).over(own.rowsBetween(Window.unboundedPreceding, 0))
    return (matches.groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
            .withColumn("upto", upto).withColumn("part", part).groupBy("doc_id", "part")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("other_id").alias("other_id"))
            .select("doc_id", "start", (F.col("end") - F.col("start")).alias("n_words"), "other_id"))
