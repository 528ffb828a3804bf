"""Scores texts for toxicity with subword-bag embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.sampling import labelled_texts
from incidentlens.llm.words import word_blocks

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
DIMENSIONS = 8
WINDOW = 3


def subwords(vocabulary: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every byte n-gram of ``<word>`` and the word it belongs to."""
    raw = np.frombuffer(b"".join(b"<%b>" % w for w in vocabulary), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, vocabulary), np.int64, len(vocabulary)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(raw))
    word = np.repeat(np.arange(len(vocabulary)), sizes)
    grams, owners = [], []
    mixed = raw.copy()
    for size in range(2, max(GRAM_SIZES) + 1):
        mixed = mixed[: len(raw) - size + 1] * np.uint64(0x9E3779B97F4A7C15) + raw[size - 1 :]
        if size in GRAM_SIZES:
            fits = left[: len(mixed)] >= size
            code = mixed[fits] * np.uint64(0xD6E8FEB86659FD93)
            grams.append((code >> np.uint64(46)).astype(np.int64))
            owners.append(word[: len(mixed)][fits])
    return np.concatenate(grams), np.concatenate(owners)


def _windows(lengths: np.ndarray, size: int, stride: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of each window of each text with words, and where each text's windows start.

    The last window of a text ends with it, so every word lies in one.
    """
    ends = np.cumsum(lengths)
    counts = np.where(lengths > 0, 1 + -(-np.maximum(lengths - size, 0) // stride), 0)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = np.minimum(np.repeat(ends - lengths, counts) + nth * stride,
                       np.repeat(np.maximum(ends - size, ends - lengths), counts))
    return start, np.minimum(start + size, np.repeat(ends, counts)), (np.cumsum(counts) - counts)[lengths > 0]


@dataclass
class ToxicityModel:
    """``effect`` is each subword vector times the softmax weights; as both are linear, scoring needs no more."""

    effect: np.ndarray
    bias: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for the most toxic window of each text; without words that of the bias alone."""
        out = np.full(len(texts), self.bias)
        for block in word_blocks(texts):
            if not len(block.ids):
                continue
            grams, owners = subwords(block.vocabulary)
            word = (np.bincount(owners, self.effect[grams], len(block.vocabulary))
                    / np.maximum(1, np.bincount(owners, minlength=len(block.vocabulary))))
            sums = np.concatenate([[0], np.cumsum(word[block.ids])])
            start, end, first = _windows(block.lengths, WINDOW, 1)
            best = np.maximum.reduceat((sums[end] - sums[start]) / (end - start), first)
            out[block.first + np.flatnonzero(block.lengths)] += best
        return 1 / (1 + np.exp(-np.clip(out, -60, 60)))


def fit_toxicity(texts: list[str], toxic: np.ndarray, rounds: int = 100, seed: int = 5) -> ToxicityModel:
    """Trains subword vectors and softmax weights together by gradient steps on all texts.

    A text counts by one window: the one that the model finds most toxic so
    far. In the first rounds it counts by the mean of all its words.
    """
    if not len(texts) or not 0 < toxic.sum() < len(texts):
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if len(texts) and toxic.all() else -4.0)
    block = next(word_blocks(texts, chars=1 << 60))
    used = np.flatnonzero(block.lengths)
    label = toxic[used].astype(np.float64)
    weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))
    grams, owners = subwords(block.vocabulary)
    seen, grams = np.unique(grams, return_inverse=True)
    share = (1 / np.bincount(owners, minlength=len(block.vocabulary)))[owners]
    words = len(block.vocabulary)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (DIMENSIONS, len(seen)))
    softmax, bias = random.normal(0, 1, DIMENSIONS), 0.0
    values = [vectors, softmax, np.zeros(1)]
    momentum, sizes = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    start, end, first = _windows(block.lengths, WINDOW, max(1, WINDOW // 2))
    whole_end = np.cumsum(block.lengths)[used]
    counts = np.diff(np.append(first, len(start)))
    for r in range(1, rounds + 1):
        effect = values[1] @ values[0]
        word = np.bincount(owners, effect[grams] * share, words)
        sums = np.concatenate([[0], np.cumsum(word[block.ids])])
        if r <= rounds // 4:
            a, b = whole_end - block.lengths[used], whole_end
        else:
            mean = (sums[end] - sums[start]) / (end - start)
            top = np.maximum.reduceat(mean, first)
            hit = np.flatnonzero(mean >= np.repeat(top, counts))
            pick = hit[np.searchsorted(hit, first)]
            a, b = start[pick], end[pick]
        logit = (sums[b] - sums[a]) / (b - a) + values[2][0]
        error = (label - 1 / (1 + np.exp(-np.clip(logit, -60, 60)))) * weight
        spread = np.zeros(len(block.ids) + 1)
        np.add.at(spread, a, error / (b - a))
        np.add.at(spread, b, -error / (b - a))
        by_word = np.bincount(block.ids, np.cumsum(spread[:-1]), words)
        by_gram = np.bincount(grams, by_word[owners] * share, len(seen))
        slopes = [np.outer(values[1], by_gram), values[0] @ by_gram, np.array([error.sum()])]
        for n, slope in enumerate(slopes):
            momentum[n] = 0.9 * momentum[n] + 0.1 * slope
            sizes[n] = 0.99 * sizes[n] + 0.01 * slope**2
            values[n] = values[n] + 0.1 * (momentum[n] / (1 - 0.9**r)) / (np.sqrt(sizes[n] / (1 - 0.99**r)) + 1e-7)
    effect = np.zeros(BUCKETS)
    effect[seen] = values[1] @ values[0]
    return ToxicityModel(effect, float(values[2][0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = 1500, most_chars: int = 20_000) -> ToxicityModel:
    """Fits the model on at most ``most_docs`` labelled documents of each label, of at most ``most_chars`` characters.

    The caller leaves out of ``labels`` what is held out for testing.
    """
    rows = labelled_texts(docs, labels, "toxic", most_docs, most_chars)
    return fit_toxicity([r["text"] for r in rows], np.array([r["toxic"] for r in rows]))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from ``threshold`` on) for every whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, score double, predicted int")
