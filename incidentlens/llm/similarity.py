"""Joins documents whose sets of word n-grams overlap, by a blocked sparse matrix product.

Rows of the matrix are distinct n-gram sets, columns are n-grams. Two sets that
are similar enough must share a column among the first few of each, whatever
the order of columns; how few follows from a set's size. Only those columns are
shuffled. Sets that meet in one are brought together, first by a sketch of a few
columns, which tells apart texts that merely share a passage. For the rest the
product of the incidence matrix with itself counts the overlap of every two, a
block of columns at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.components import GROUP_LINKS, connected, forest, group_links, thinned
from incidentlens.llm.exchange import bucket_count, by_bucket, numbered_rows, packed, packed_schema, runs, unpacked
from incidentlens.llm.sampling import sampled_by_key
from incidentlens.llm.words import word_blocks
from incidentlens.session import stored

SHINGLE = 5
SIMILAR = (3, 4)  # an overlap of at least 3/4 of the union
SKETCH = 64
SKETCH_SHARE = 0.3  # of similar sets a sketch shares 3/4 on average; this is 8 standard deviations less
BLOCK_SETS = 1500
BLOCK_COLUMNS = 1024


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[str | None], size: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams of lower-cased words.

    A text with fewer words than an n-gram has one, of all its words.
    """
    for block in word_blocks(texts):
        known = np.fromiter(map(xxhash.xxh3_64_intdigest, block.vocabulary), np.uint64, len(block.vocabulary))
        start = 0
        for end in block.ends.tolist():
            words = known[block.ids[start:end]]
            n, start = min(size, len(words)), end
            if not n:
                yield np.zeros(0, np.uint64)
                continue
            grams = np.full(len(words) - n + 1, n, np.uint64)
            for k in range(n):
                grams = _scrambled(grams + words[k : len(words) - n + 1 + k])
            yield np.unique(grams)


def _set_key(grams: np.ndarray) -> int:
    """A digest of a whole set; equal sets have equal keys."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1 if len(grams) else 0


def _needed(n: int) -> int:
    """How many of a set's columns, in any fixed order, hold one that it shares with every similar set."""
    least, out_of = SIMILAR
    return n - -(-least * n // out_of) + 1


def common_columns(docs: DataFrame, sample_docs: int = 2000, share: float = 0.005) -> np.ndarray:
    """Hashes found in at least ``share`` of at most ``sample_docs`` documents.

    They go last in the order of columns, which keeps the groups that meet in a
    column small. Links are the same without them.
    """
    texts = docs.select(F.col("doc_id").alias("__doc"), F.col("text").alias("__text"))
    rows = sampled_by_key(texts, "__doc", sample_docs, F.length("__text") < 20_000).collect()
    sets = list(shingle_sets([r["__text"] for r in rows]))
    if not sets:
        return np.zeros(0, np.uint64)
    found, counts = np.unique(np.concatenate(sets), return_counts=True)
    return found[counts >= max(3, share * len(sets))]


def set_members(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key and sketch (the smallest hashes of the set) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _set_key(s), s[:SKETCH].astype(np.uint32).tobytes()) for s in shingle_sets(batch.column(1).to_pylist())]
            sizes, keys, sketches = zip(*sets, strict=True) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())],
                                             ["doc_id", "n_shingles", "set_key", "sketch"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n_shingles long, set_key long, sketch binary")


def meeting_sets(docs: DataFrame) -> DataFrame:
    """set_key and pivot: sets that share a needed column and may be of similar size have a pivot in common.

    The pivot is the smallest key of those that meet. Sizes are cut into bands a
    quarter apart; a set stands in its own band and the next, so that similar
    sizes always meet. Copies of a text in one block of input are packed once.
    """
    spark = docs.sparkSession
    buckets, last = np.uint64(bucket_count(spark)), common_columns(docs)

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, grams, keys, sizes = set(), [], [], []
            for own in shingle_sets(batch.column(0).to_pylist()):
                key = _set_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    common = np.isin(own, last, assume_unique=True) if len(last) else np.zeros(len(own), bool)
                    own_needed = np.concatenate([own[~common], own[common]])[: _needed(len(own))]
                    grams.append(own_needed)
                    keys.append(np.full(len(own_needed), key, np.int64))
                    sizes.append(np.full(len(own_needed), len(own), np.int32))
            if grams:
                gram = np.concatenate(grams)
                yield packed((gram % buckets).astype(np.int32), {"gram": gram, "key": np.concatenate(keys), "size": np.concatenate(sizes)})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, grams, keys, sizes in runs(batches):
            gram, key, size = unpacked(grams, np.uint64), unpacked(keys, np.int64), unpacked(sizes, np.int32)
            band = np.floor(np.log(size) / np.log(SIMILAR[1] / SIMILAR[0]) + 1e-9).astype(np.int64)
            gram, key, band = np.tile(gram, 2), np.tile(key, 2), np.concatenate([band, band + 1])
            order = np.lexsort((key, band, gram))
            gram, key, band = gram[order], key[order], band[order]
            new = np.flatnonzero(np.append(True, (gram[1:] != gram[:-1]) | (band[1:] != band[:-1])))
            counts = np.diff(np.append(new, len(gram)))
            pivot = np.repeat(key[new], counts)
            several = np.repeat(key[np.append(new[1:], len(gram)) - 1] != key[new], counts)
            pairs = np.unique(np.stack([key[several], pivot[several]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["set_key", "pivot"])

    parts = docs.select("text").mapInArrow(columns, packed_schema(["gram", "key", "size"]))
    return by_bucket(parts).mapInArrow(meet, "set_key long, pivot long").distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of every left with every right set: incidence blocks multiplied and summed."""
    total = np.zeros((len(left), len(right)), np.float32)
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(shared), BLOCK_COLUMNS):
        block = shared[start : start + BLOCK_COLUMNS]
        sides = []
        for sets in (left, right):
            owner, gram = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
            at = np.minimum(np.searchsorted(block, gram), len(block) - 1)
            hit = block[at] == gram
            incidence = np.zeros((len(sets), len(block)), np.float32)
            incidence[owner[hit], at[hit]] = 1
            sides.append(incidence)
        total += sides[0] @ sides[1].T
    return total


def similar_links(left_keys: np.ndarray, left: list[np.ndarray], right_keys: np.ndarray, right: list[np.ndarray]) -> np.ndarray:
    """Pairs of keys that are similar, thinned out to a forest with the same components."""
    sizes, others = np.array([len(s) for s in left]), np.array([len(s) for s in right])
    least, out_of = SIMILAR
    fit = (out_of * np.minimum.outer(sizes, others) >= least * np.maximum.outer(sizes, others))
    if not (fit & (left_keys[:, None] != right_keys)).any():
        return np.zeros((0, 2), np.int64)
    common = overlaps(left, right)
    union = np.add.outer(sizes, others) - common
    a, b = np.nonzero(fit & (out_of * common >= least * union) & (left_keys[:, None] != right_keys))
    return forest(left_keys[a], right_keys[b])


def _cells(met: DataFrame) -> DataFrame:
    """Cuts large groups of sets that meet into blocks, and puts every two blocks (i, j) of a group into a cell."""
    blocks = met.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("blocks"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                         lambda o: F.struct("pivot", F.least(o, "own").alias("i"), F.greatest(o, "own").alias("j"), "own"))
    return (met.join(blocks, "pivot").withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
            .select("set_key", F.explode(others).alias("cell")))


def _by_cell(rows: DataFrame) -> DataFrame:
    """``rows`` has pivot, i, j, own, set_key and the hashes of a set."""
    return rows.repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j")


def _sides(batches: Iterator[pa.RecordBatch], kind: type) -> Iterator[tuple[int, tuple[np.ndarray, list[np.ndarray], np.ndarray, list[np.ndarray]]]]:
    """Of each cell its group, and the keys and sets of its two blocks."""
    for pivot, i, j, own, keys, blobs in runs(batches, 3):
        key, once = np.unique(np.array(keys), return_index=True)
        block = np.array(own)[once]
        a, b = np.flatnonzero(block == i[0]), np.flatnonzero(block == j[0])
        if len(a) and len(b) and len(key) > 1:
            found = [np.frombuffer(blobs[n], kind) for n in once]
            yield pivot[0], (key[a], [found[n] for n in a], key[b], [found[n] for n in b])


def close_sets(met: DataFrame, members: DataFrame) -> DataFrame:
    """set_key and pivot: the sets with like sketches, in groups that any chain of likeness stays within.

    So each whole set is later sent to one group alone, however many it met.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pivot, (left_keys, left, right_keys, right) in _sides(batches, np.uint32):
            least = SKETCH_SHARE * np.minimum.outer([len(s) for s in left], [len(s) for s in right])
            a, b = np.nonzero((overlaps(left, right) >= least) & (left_keys[:, None] != right_keys))
            if len(a):
                yield group_links(pivot, forest(left_keys[a], right_keys[b]))

    sketches = members.groupBy(F.col("set_key")).agg(F.first("sketch").alias("sketch"))
    placed = _cells(met).join(sketches, "set_key").select("cell.*", "set_key", "sketch")
    return connected(thinned(_by_cell(placed).mapInArrow(compare, GROUP_LINKS))).select(F.col("node").alias("set_key"), F.col("component").alias("pivot"))


def set_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """a and b: links between set keys that have the components of all links.

    Whole sets are needed only for those with a like sketch in their group; they
    are made anew from the text of one document per set.
    """
    close = close_sets(stored(meeting_sets(docs), "meeting-sets"), members)
    first = members.groupBy("set_key").agg(F.min("doc_id").alias("of_doc"))
    wanted = _cells(close).groupBy("set_key").agg(F.collect_list("cell").alias("cells")).join(first, "set_key")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 200):
                some = batch.slice(part, 200)
                found = [s.tobytes() for s in shingle_sets(some.column(1).to_pylist())]
                rows = [(c["pivot"], c["i"], c["j"], c["own"], key, grams) for key, cells, grams in
                        zip(some.column(0).to_pylist(), some.column(2).to_pylist(), found, strict=True) for c in cells]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pivot, sides in _sides(batches, np.uint64):
            links = similar_links(*sides)
            if len(links):
                yield group_links(pivot, links)

    kinds, names = [pa.int64(), *[pa.int32()] * 3, pa.int64(), pa.binary()], ["pivot", "i", "j", "own", "set_key", "grams"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(wanted, F.col("doc_id") == F.col("of_doc"))
    grams = texts.select("set_key", "text", "cells").mapInArrow(sets, "pivot long, i int, j int, own int, set_key long, grams binary")
    return thinned(_by_cell(grams).mapInArrow(link, GROUP_LINKS))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of similar documents reach.

    Documents are similar if their sets of five-word shingles overlap in at
    least three quarters of their union. Null and empty texts have no shingles
    and stand alone. Repeated rows have the same set and so the same component.
    """
    members = stored(set_members(docs), "sets")
    parts = connected(set_links(docs, members))
    smallest = members.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first"))
    rooted = smallest.join(parts.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("component", "set_key"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_set = rooted.join(lowest, "root").select(F.col("set_key").alias("of_set"), "component_id")
    return (members.join(of_set, (F.col("set_key") == F.col("of_set")) & (F.col("n_shingles") > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group of similar texts; of repeated rows one stays.

    Only texts make rows similar: rows without a doc_id, or that share one, stay
    if their texts differ. Without an id a row comes last in its group, and
    without words it always stays.
    """
    rows = numbered_rows(docs)
    first = similar_documents(rows.select(F.col("__row").alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("__first"))
    kept = rows.join(first, F.col("__row") == F.col("__first"), "left_semi")
    return kept.withColumn("__own", F.when(F.col("doc_id").isNull(), F.col("__row"))).dropDuplicates(["doc_id", "text", "__own"]).select(*docs.columns)
