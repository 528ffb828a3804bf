"""Scores texts with a Katz backoff model of word pairs.

Every word has pairs of its own, however rare it is; words and pairs are told
apart by 64-bit hashes. Texts lie in blocks. A block asks for the counts of its
distinct words and pairs by sorted hash, and the answers come back in the same
order, so that neither texts nor answers travel once per token. What has to be
summed over all pairs of a word meets at the word's hash. No table has to fit
into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.exchange import bucket_count, by_bucket, runs
from incidentlens.llm.words import word_blocks
from incidentlens.session import stored

BLOCK_CHARS = 12_000_000
DISCOUNTED = 5
NO_ID = -(1 << 63)  # stands for a null doc_id between tasks
COUNTED, SCORED, WORDS, PAIRS = range(4)  # what a row that travels to a block holds: its texts, to be scored or not, or answers
SUMS, ASKED, PARTS = range(3)  # what a row that travels to a word's bucket holds
RESULTS = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}


@dataclass
class Katz:
    """Word and pair counts of the learnt texts, as the answers to each block that asked for them."""

    tokens: int
    slots: int  # what add-one counts are divided by
    discount: np.ndarray  # by count up to DISCOUNTED; 1 above
    blocks: DataFrame  # block, kind, ids, learnt, sizes, texts
    counts: DataFrame  # block, kind, bucket, found


def _squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, those of equal weight together, compressed after its length."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _restored(blob: bytes, kind: type) -> np.ndarray:
    length, width = int.from_bytes(blob[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(blob[8:], length * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, length).T).reshape(-1).view(kind)


def _by_range(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The buckets that sorted hashes fall in, by equal ranges, and where each one's hashes lie."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    found, first = np.unique(bucket, return_index=True)
    edges = [*first.tolist(), len(keys)]
    return ((int(b), slice(*edge)) for b, *edge in zip(found, edges, edges[1:], strict=False))


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"block": pa.int64(), "bucket": pa.int32(), "kind": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)


@dataclass
class Tokens:
    """A block's tokens: the numbers of each one's word, of the word before and of its text; the last word is the end of a text."""

    learnt: np.ndarray
    ids: np.ndarray
    words: np.ndarray  # sorted hashes
    before: np.ndarray
    token: np.ndarray
    text: np.ndarray
    pairs: np.ndarray  # sorted hashes
    once: np.ndarray  # a token of each pair
    pair: np.ndarray  # each token's pair

    @classmethod
    def of(cls, ids: bytes, learnt: bytes, sizes: bytes, texts: bytes) -> Tokens:
        """The end also stands before the first word."""
        ends, joined = np.cumsum(_restored(sizes, np.int64)).tolist(), _restored(texts, np.uint8).tobytes()
        block = next(word_blocks([joined[a:b].decode("utf-8", "surrogatepass") for a, b in zip([0, *ends], ends, strict=False)], chars=len(joined) + 1))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, [*block.vocabulary, b""]), np.uint64, len(block.vocabulary) + 1)
        words, number = np.unique(hashes, return_inverse=True)
        text = np.repeat(np.arange(len(block.lengths)), block.lengths + 1)
        token = np.full(len(text), number[-1], np.int64)
        token[np.append(text[1:] == text[:-1], False)] = number[block.ids]
        before = np.append(number[-1], token[:-1])
        pairs, once, pair = np.unique(words[before] * np.uint64(0x9E3779B97F4A7C15) + words[token], return_index=True, return_inverse=True)
        return cls(_restored(learnt, np.int8), _restored(ids, np.int64), words, before, token, text, pairs, once, pair)


def good_turing(of_counts: np.ndarray) -> np.ndarray:
    """Katz's discount ratios for counts 0 to DISCOUNTED, from the number of pairs seen 1, 2, ... times.

    A ratio that the numbers do not support (a small or odd corpus) becomes ``1 - 0.5 / r``.
    """
    ratio = np.ones(DISCOUNTED + 1)
    n = np.append(0, of_counts).astype(np.float64)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        good = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 0.0
        value = (good - rest) / (1 - rest) if rest < 1 else 0.0
        ratio[r] = value if 0 < value < 1 else 1 - 0.5 / r
    return ratio


def _discounted(count: np.ndarray, discount: np.ndarray) -> np.ndarray:
    return count * discount[np.where(count > DISCOUNTED, 0, count)]


def _blocks(docs: DataFrame, learnt: Column) -> DataFrame:
    """Stores documents as blocks of whole texts; the model learns from those that are ``learnt``."""
    names = ["ids", "learnt", "sizes", "texts"]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, learns = batch.column(0).to_numpy(), batch.column(2).to_numpy().astype(np.int8)
            raw = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            sizes = np.array([len(t) for t in raw], np.int64)
            edges = [*np.unique((np.cumsum(sizes) - sizes) // BLOCK_CHARS, return_index=True)[1].tolist(), len(raw)]
            for a, b in zip(edges, edges[1:], strict=False):
                columns = (ids[a:b], learns[a:b], sizes[a:b], np.frombuffer(b"".join(raw[a:b]), np.uint8))
                yield _rows([tuple(map(_squeezed, columns))], names)

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), "text", F.when(learnt, 1).otherwise(0))
    packed = rows.mapInArrow(gather, ", ".join(f"{n} binary" for n in names))
    return stored(packed.select(F.monotonically_increasing_id().alias("block"), F.lit(SCORED).alias("kind"), *names), "text-blocks")


def _counted(blocks: DataFrame) -> Katz:
    """Counts the learnt texts' words and pairs for every block."""
    buckets = bucket_count(blocks.sparkSession)
    asked = ["bucket", "block", "kind", "hashes", "counts"]
    figures = ["tokens", "types", *(f"n{r}" for r in range(1, DISCOUNTED + 2))]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, *columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                t = Tokens.of(*columns)
                learnt = t.learnt[t.text]
                for kind, hashes, place in ((WORDS, t.words, t.token), (PAIRS, t.pairs, t.pair)):
                    count = np.bincount(place, learnt, len(hashes)).astype(np.int64)
                    yield _rows([(b, block, kind, _squeezed(np.diff(hashes[at], prepend=np.uint64(0))), _squeezed(count[at]))
                                 for b, at in _by_range(hashes, buckets)], asked)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, block, kinds, hashes, counts in runs(batches):
            for kind in set(kinds):
                rows = [n for n, k in enumerate(kinds) if k == kind]
                keys = [np.cumsum(_restored(hashes[n], np.uint64), dtype=np.uint64) for n in rows]
                _, once, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
                total = np.bincount(place, np.concatenate([_restored(counts[n], np.int64) for n in rows])).astype(np.int64)
                found = 2 * total[place]
                found[once] += 1  # one block speaks for each pair when pairs are summed
                parts = np.split(found, np.cumsum([len(k) for k in keys])[:-1])
                often = np.bincount(np.minimum(total, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]
                sums = [total.sum(), 0, *often] if kind == PAIRS else [0, np.count_nonzero(total), *(0 * often)]
                batch = _rows([(block[n], kind, bucket[0], _squeezed(p)) for n, p in zip(rows, parts, strict=True)], ["block", "kind", "bucket", "found"])
                first = np.arange(len(rows)) == 0
                yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(first * int(v)) for v in sums)], [*batch.schema.names, *figures])

    questions = by_bucket(blocks.mapInArrow(ask, "bucket int, block long, kind int, hashes binary, counts binary"))
    counts = stored(questions.mapInArrow(answer, "block long, kind int, bucket int, found binary, " + ", ".join(f"{n} long" for n in figures)), "counts")
    tokens, types, *of_counts = (n or 0 for n in counts.agg(*[F.sum(n) for n in figures]).first())
    # All words not seen in training share one more type.
    return Katz(tokens, tokens + types + 1, good_turing(np.array(of_counts)), blocks, counts.select("block", "kind", "bucket", "found"))


def _looked_up(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, 0 without one; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(asked), values.dtype)
    near = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[near] == asked, values[near], 0)


def _scores(model: Katz) -> DataFrame:
    """Scores the texts to be scored in the model's blocks.

    A seen pair is divided by its context's count, which each block knows but for
    contexts without discounted pairs; those and the backoff weights of unseen
    pairs are asked for at the context's bucket.
    """
    discount, slots, buckets = model.discount, model.slots, bucket_count(model.blocks.sparkSession)
    columns = ["bucket", "kind", *(f"c{n}" for n in range(5))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, kinds, _, found, *texts in runs(batches):
            t = Tokens.of(*(c[0] for c in texts))
            of_word, of_pair = (np.concatenate([_restored(f, np.int64) for f, k in zip(found, kinds, strict=True) if k == kind]) for kind in (WORDS, PAIRS))
            known, count = of_word >> 1, of_pair >> 1
            context, low = t.before[t.once], np.zeros(len(known), bool)
            low[context[(count > 0) & (count <= DISCOUNTED)]] = True
            ours = (count > 0) & (of_pair & 1 > 0)
            kept = np.bincount(context[ours], _discounted(count[ours], discount), len(known))
            seen = np.bincount(context[ours], known[t.token[t.once[ours]]] + 1, len(known))
            summed = np.flatnonzero(seen)
            rows = [(b, SUMS, *(_squeezed(v[summed][at]) for v in (t.words, kept, seen, known)), None) for b, at in _by_range(t.words[summed], buckets)]
            if kinds[0] == SCORED:
                times = count[t.pair]
                base = np.log10(known[t.token] + 1) - np.log10(slots)
                value, met = base.copy(), times > 0
                value[met] = np.log10(_discounted(times[met], discount)) - np.where(low[t.before[met]], np.log10(known[t.before[met]]), 0)
                values = (np.ones(len(base)), known[t.token] > 0, base, value)
                sums = (np.bincount(t.text, v).astype(kind) for v, kind in zip(values, RESULTS.values(), strict=True))
                rows.append((block[0] % buckets, PARTS, *map(_squeezed, (t.ids, *sums))))
                asks = np.where(met, ~low[t.before], known[t.before] > 0)
                which, times = np.unique((t.before[asks] * len(t.ids) + t.text[asks]) * 2 + met[asks], return_counts=True)
                word, doc = t.words[which // 2 // len(t.ids)], t.ids[which // 2 % len(t.ids)]
                rows += [(b, ASKED, *(_squeezed(v[at]) for v in (word, doc, which % 2, times)), None) for b, at in _by_range(word, buckets)]
            if rows:
                yield _rows(rows, columns)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, kinds, *packed in runs(batches):
            def arrived(kind: int, types: list[type]) -> list[np.ndarray]:
                rows = [n for n, k in enumerate(kinds) if k == kind]
                return [np.concatenate([np.empty(0, t), *(_restored(c[n], t) for n in rows)]) for c, t in zip(packed, types, strict=False)]

            words, *sums = arrived(SUMS, [np.uint64, np.float64, np.float64, np.int64])
            context, once, place = np.unique(words, return_index=True, return_inverse=True)
            kept, seen, every = np.bincount(place, sums[0], len(context)), np.bincount(place, sums[1], len(context)), sums[2][once]
            divisor = np.where(kept < every, every, every + 1)  # a context without discounted counts leaves one count
            backoff = np.log10((1 - kept / divisor) * slots / (slots - seen))
            word, doc, met, times = arrived(ASKED, [np.uint64, np.int64, np.int64, np.int64])
            value = times * np.where(met == 1, -_looked_up(context, np.log10(divisor), word), _looked_up(context, backoff, word))
            whose, place = np.unique(doc, return_inverse=True)
            asked = [np.zeros(len(whose), kind) for kind in RESULTS.values()]
            np.add.at(asked[-1], place, value)
            for results in ([whose, *asked], arrived(PARTS, [np.int64, *RESULTS.values()])):
                yield pa.RecordBatch.from_arrays([pa.array(v) for v in results], ["doc_id", *RESULTS])

    parts = ["ids", "learnt", "sizes", "texts"]
    texts = model.blocks.select("block", "kind", F.lit(-1).alias("bucket"), F.lit(None).cast("binary").alias("found"), *parts)
    met = texts.union(model.counts.select("*", *[F.lit(None).cast("binary").alias(p) for p in parts]))
    scored = met.repartition("block").sortWithinPartitions("block", "kind", "bucket").mapInArrow(score, "bucket int, kind int, " + ", ".join(f"{c} binary" for c in columns[2:]))
    results = by_bucket(scored).mapInArrow(finish, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return results.groupBy(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")).agg(*[F.sum(n).alias(n) for n in RESULTS])


def train_katz(training: DataFrame) -> Katz:
    """Counts the words and word pairs of all texts, and how pair counts are discounted."""
    return _counted(_blocks(training, F.lit(True)))


def katz_scores(docs: DataFrame, model: Katz) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every whole text.

    ``base_score`` is the add-one unigram score. A pair seen in training has its
    discounted share of its context; any other backs off to the context's weight
    times the word's own probability. Null texts are empty and consist of the end
    alone. Rows that share a doc_id, or have none, are scored as parts of one document.
    The model's texts are counted again together with ``docs``; :func:`train_and_score` counts once.
    """
    learnt = model.blocks.withColumn("kind", F.lit(COUNTED))
    asking = _blocks(docs, F.lit(False)).withColumn("block", -1 - F.col("block"))
    return _scores(_counted(learnt.union(asking)))


def train_and_score(docs: DataFrame, learnt: Column) -> tuple[Katz, DataFrame]:
    """A model of the ``learnt`` rows and its :func:`katz_scores` of all rows, which are counted together."""
    model = _counted(_blocks(docs, learnt))
    return model, _scores(model)
