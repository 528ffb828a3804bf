"""Removes passages that also stand earlier in the corpus, found by sorting suffixes.

Every string of ``length`` bytes holds an anchor: the place whose next few
bytes have the smallest hash among all places in the string. Equal strings
have equal anchors, so it is enough to bring together the surroundings of
anchors with the same hash and to sort the suffixes in there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.exchange import bucket_count, by_bucket, numbered_rows, packed, packed_schema, runs, unpacked
from incidentlens.llm.suffixes import suffix_order
from incidentlens.session import stored

LENGTH = 100
ANCHOR = 24
SORT_BYTES = 4_000_000


def _raw(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)


def anchors(raw: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of ``length`` bytes: hash, first string and number of strings that have it."""
    strings = len(raw) - length + 1
    if strings <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    gram, width = min(ANCHOR, length), 1
    code = raw.astype(np.uint64) + np.uint64(1)
    while width < gram:  # hashes of 2, 4, 8, 16 ... bytes from two halves, which overlap at the end
        step = min(width, gram - width)
        code = code[:-step] * np.uint64(0x9E3779B97F4A7C15) ^ (code[step:] + (code[step:] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        width += step
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    bits = np.uint64(max(1, int(len(code)).bit_length()))
    least = (code >> bits << bits) | np.arange(len(code), dtype=np.uint64)  # of equal hashes the first place
    window, width = length - gram + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    new = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    place = (least[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return code[place], new, np.diff(np.append(new, strings))


def repeated_anchors(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """text_key and firsts: for each distinct text the anchors whose hash occurs twice or more, by their first string."""
    buckets = np.uint64(bucket_count(docs.sparkSession))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            codes, firsts, keys = [], [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if key not in seen:
                    seen.add(key)
                    code, first, _ = anchors(_raw(text.as_py()), length)
                    codes.append(code)
                    firsts.append(first.astype(np.int32))
                    keys.append(np.full(len(code), key, np.int64))
            if codes:
                code = np.concatenate(codes)
                yield packed((code % buckets).astype(np.int32), {"code": code, "first": np.concatenate(firsts), "key": np.concatenate(keys)})

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, firsts, keys in runs(batches):
            code, first, key = unpacked(codes, np.uint64), unpacked(firsts, np.int32), unpacked(keys, np.int64)
            order = np.lexsort((first, key, code))
            code, first, key = code[order], first[order], key[order]
            same = code[1:] == code[:-1]
            once = np.append(True, ~(same & (key[1:] == key[:-1]) & (first[1:] == first[:-1])))  # a text packed by two tasks
            code, first, key = code[once], first[once], key[once]
            same = code[1:] == code[:-1]
            again = np.append(same, False) | np.append(False, same)
            if again.any():
                order = np.argsort(key[again], kind="stable")
                key, first = key[again][order], first[again][order]
                cuts = np.flatnonzero(np.diff(key, prepend=key[0] - 1 if key[0] > -(2**63) else 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[cuts]), pa.array([first[a:b].tobytes() for a, b in zip(cuts, np.append(cuts[1:], len(key)), strict=True)], pa.binary())],
                    ["text_key", "firsts"])

    texts = docs.where(F.octet_length("text") >= length).select(F.xxhash64("text"), "text")
    found = by_bucket(texts.mapInArrow(pack, packed_schema(["code", "first", "key"]))).mapInArrow(match, "text_key long, firsts binary")
    return found.groupBy("text_key").agg(F.collect_list("firsts").alias("firsts"))


def earlier_strings(surroundings: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of surroundings that share an anchor hash, the strings that an earlier one holds: doc_id, first, starts (a flag per string)."""
    def sort(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(h[3]) for h in held])
        strings = sizes - length + 1
        begin = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(held)), strings)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
        starts = begin[owner] + nth
        ordered, equal = suffix_order(np.frombuffer(b"".join(h[3] for h in held), np.uint8), starts, length)
        rank = np.zeros(sizes.sum(), np.int64)
        rank[starts] = np.arange(len(starts))
        own = rank[ordered]
        doc, place = np.array([h[1] for h in held])[owner[own]], np.array([h[2] for h in held])[owner[own]] + nth[own]
        sort_key = np.lexsort((place, doc, equal))
        classes = equal[sort_key]
        later = np.append(False, classes[1:] == classes[:-1])
        flags = np.zeros(len(starts), np.uint8)
        flags[own[sort_key[later]]] = 1
        cuts = np.cumsum(strings) - strings
        return pa.RecordBatch.from_arrays(
            [pa.array([h[1] for h in held], pa.int64()), pa.array([h[2] for h in held], pa.int32()),
             pa.array([flags[a : a + n].tobytes() for a, n in zip(cuts.tolist(), strings.tolist(), strict=True)], pa.binary())],
            ["doc_id", "first", "later"])

    def unmatched(alone: list[tuple[int, int]]) -> pa.RecordBatch:
        docs, firsts = zip(*alone, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(firsts, pa.int32()), pa.array([b""] * len(docs), pa.binary())],
                                          ["doc_id", "first", "later"])

    held, size, alone = [], 0, []
    for codes, *rows in runs(surroundings):
        earliest: dict[bytes, tuple[int, int]] = {}
        for doc, first, around in zip(*rows, strict=True):
            earliest[around] = min((doc, first), earliest.get(around, (doc, first)))
        if len(earliest) > 1:
            held += ((codes[0], doc, first, around) for around, (doc, first) in earliest.items())
            size += sum(map(len, earliest))
            if size > SORT_BYTES:
                yield sort(held)
                held, size = [], 0
        else:
            alone += earliest.values()
            if len(alone) > 50_000:
                yield unmatched(alone)
                alone = []
    if held:
        yield sort(held)
    if alone:
        yield unmatched(alone)


def _removed(raw: np.ndarray, firsts: np.ndarray, later: dict[int, bytes], length: int) -> np.ndarray:
    """Which bytes lie in a string that also starts earlier.

    Surroundings that are not the first of their kind repeat earlier ones as a
    whole; of the first of a kind only the strings flagged in ``later`` do.
    """
    _, first, counts = anchors(raw, length)
    starts = np.zeros(len(raw) + 1, np.int64)
    sizes = dict(zip(first.tolist(), counts.tolist(), strict=True))
    begins = np.zeros(len(raw), bool)
    for at in firsts.tolist():
        flags = later.get(at)
        if flags is None:
            begins[at : at + sizes[at]] = True
        elif flags:
            begins[at : at + sizes[at]] |= np.frombuffer(flags, bool)
    at = np.flatnonzero(begins)
    starts[at] += 1
    starts[at + length] -= 1
    return np.cumsum(starts[:-1]) > 0


PARTS = "doc_id long, n_removed long, n_spans long, kept_hash string, kept string"


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame]:
    """What is left of documents that repeat something, and a table of all documents.

    The first frame has doc_id, n_removed, n_spans, kept_hash (SHA-256 of the
    bytes left) and kept (the whole characters left) for the first document of
    each text that partly repeats earlier ones. The
    second has doc_id, n_bytes, text_hash, text_key and first_doc, the smallest
    doc_id with the same text: later copies repeat it whole.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    facts = stored(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_hash"),
                                F.xxhash64("text").alias("text_key")), "texts")
    originals = facts.groupBy("text_hash", "text_key").agg(F.min("doc_id").alias("first_doc"))
    listed = repeated_anchors(texts, length)
    wanted = originals.join(listed, "text_key").select(F.col("first_doc").alias("of_doc"), F.col("text_key").alias("of_key"), "firsts")
    # Not written as an equality: the texts would be dealt by both keys, and once more to drop repeated rows.
    work = stored(texts.join(wanted, F.col("doc_id") == F.col("of_doc")).where(F.xxhash64("text").between(F.col("of_key"), F.col("of_key")))
                  .select("doc_id", "text", "firsts").dropDuplicates(["doc_id"]), "repeating-texts")

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, bytes], tuple[int, int]] = {}  # the earliest place of each kind
            for doc, text, firsts in zip(*batch.columns, strict=True):
                raw = _raw(text.as_py())
                code, first, counts = anchors(raw, length)
                listed = np.isin(first, unpacked(firsts.as_py(), np.int32))
                own = raw.tobytes()
                for c, a, n in zip(code[listed].astype(np.int64).tolist(), first[listed].tolist(), counts[listed].tolist(), strict=True):
                    kind, place = (c, own[a : a + n + length - 1]), (doc.as_py(), a)
                    found[kind] = min(place, found.get(kind, place))
                if len(found) > 50_000:
                    yield listed_kinds(found)
                    found = {}
            if found:
                yield listed_kinds(found)

    def listed_kinds(found: dict[tuple[int, bytes], tuple[int, int]]) -> pa.RecordBatch:
        columns = zip(*((c, doc, at, around) for (c, around), (doc, at) in found.items()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    kinds, names = [pa.int64(), pa.int64(), pa.int32(), pa.binary()], ["code", "doc_id", "first", "around"]
    later = (work.mapInArrow(surroundings, "code long, doc_id long, first int, around binary")
             .repartition("code").sortWithinPartitions("code")
             .mapInArrow(lambda b: earlier_strings(b, length), "doc_id long, first int, later binary")
             .groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.struct("first", "later")).alias("later")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, firsts, flags in zip(*batch.columns, strict=True):
                raw = _raw(text.as_py())
                gone = _removed(raw, unpacked(firsts.as_py(), np.int32), {f["first"]: f["later"] for f in flags.as_py() or []}, length)
                kept = raw[~gone].tobytes()
                out.append((doc.as_py(), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                            hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.string()] * 2, strict=True)],
                                                 ["doc_id", "n_removed", "n_spans", "kept_hash", "kept"])

    parts = (work.join(later, F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "firsts", "later")
             .mapInArrow(cut, PARTS).where("n_removed > 0"))
    return parts, facts.join(originals, ["text_hash", "text_key"])


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes left) of every document.

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts earlier: in a document with a smaller doc_id, or before it in its
    own. Null texts are empty. Rows that repeat a doc_id and its text count as
    one document, and each gets its result.
    """
    parts, facts = repeated_passages(docs, length)
    cut = parts.select(F.col("doc_id").alias("of_doc"), "n_removed", "n_spans", "kept_hash")
    copy = (F.col("doc_id") > F.col("first_doc")) & (F.col("n_bytes") >= length)
    nothing = hashlib.sha256(b"").hexdigest()
    return (facts.join(cut, (F.col("doc_id") == F.col("of_doc")) & (F.col("doc_id") == F.col("first_doc")), "left")
            .select("doc_id", "n_bytes", F.when(copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
                    F.when(copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
                    F.when(copy, F.lit(nothing)).otherwise(F.coalesce("kept_hash", "text_hash")).alias("kept_sha256")))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut out of their texts; those left without any text go.

    Where a cut falls inside a character, what remains of it is dropped. Later
    copies of a whole text go if it has at least ``length`` bytes. Every row is a
    document of its own, in order of doc_id; those without one come last.
    """
    rows = numbered_rows(docs)
    parts, facts = repeated_passages(rows.select(F.col("__row").alias("doc_id"), "text"), length)
    left = parts.select(F.col("doc_id").alias("__doc"), F.col("kept").alias("__kept"))
    copies = facts.where((F.col("doc_id") > F.col("first_doc")) & (F.col("n_bytes") >= length)).select(F.col("doc_id").alias("__copy")).distinct()
    kept = rows.join(copies, F.col("__row") == F.col("__copy"), "left_anti").join(left, F.col("__row") == F.col("__doc"), "left")
    text = F.when(F.col("__doc").isNull(), F.col("text")).otherwise(F.col("__kept"))
    return kept.withColumn("text", text).where(F.col("__doc").isNull() | (F.col("text") != "")).select(*docs.columns)
