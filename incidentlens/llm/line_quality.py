"""Keeps documents by their share of content lines, labelled by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.llm.sampling import labelled_texts
from incidentlens.llm.words import raw_words

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
END_MARKS = (".", "!", "?", ":", '"', ")")
WINDOW = 5
FEATURES = 10


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more, the first one included."""
    n = len(words)
    if n <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    base = len(numbers)
    if base**WINDOW < 2**63:
        codes = ids[: n - 4]
        for k in range(1, WINDOW):
            codes = codes * base + ids[k : n - 4 + k]
    else:  # numbering pairs first keeps the codes exact
        _, pairs = np.unique(ids[:-1] * base + ids[1:], return_inverse=True)
        _, fours = np.unique(pairs[:-2] * n + pairs[2:], return_inverse=True)
        codes = fours[: n - 4] * base + ids[4:]
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n - 4, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covers = np.zeros(n + 1, np.int64)
    covers[: n - 4] += again
    covers[WINDOW : n + 1] -= again
    return int((np.cumsum(covers[:n]) > 0).sum())


def _line_features(line: str, words: int, again: bool) -> list[float]:
    chars = len(line)
    distinct = len(set(line.split()))
    symbols = sum(map(line.count, SYMBOLS))
    return [1.0, symbols > 2, symbols * 12 > chars, "|" in line, again, line.isupper(), distinct * 2 < words,
            words < 4, not line.rstrip(SPACES).endswith(END_MARKS), line.count("!") * 10 > words]


def text_lines(text: str | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Of each line with a word its features and words; and how many equal an earlier line."""
    features, sizes, seen, repeated = [], [], set(), 0
    for line in (text or "").split("\n"):
        if words := len(line.encode("utf-8", "surrogatepass").split()):
            again = line in seen
            seen.add(line)
            repeated += again
            features.append(_line_features(line, words, again))
            sizes.append(words)
    return np.array(features, np.float64).reshape(-1, FEATURES), np.array(sizes, np.int64), repeated


@dataclass
class LineModel:
    """Weights of the field: a score for "content" per feature, and one per pair of neighbouring labels."""

    emission: np.ndarray
    transition: np.ndarray

    def labels(self, features: np.ndarray) -> np.ndarray:
        """The likeliest label sequence (1: content), by Viterbi decoding."""
        scores = (features @ self.emission).tolist()
        (bb, bc), (cb, cc) = self.transition.tolist()
        boiler, content, back = 0.0, 0.0, []
        for n, score in enumerate(scores):
            if n:
                from_b, from_c = (boiler + bb, content + cb), (boiler + bc, content + cc)
                back.append((from_b[1] > from_b[0], from_c[1] >= from_c[0]))
                boiler, content = max(from_b), max(from_c)
            content += score
        state, path = int(content >= boiler), []
        for step in reversed(back):
            path.append(state)
            state = int(step[state])
        return np.array(([state] + path[::-1]) if scores else [], np.int64)


def fit_lines(texts: list[np.ndarray], good: np.ndarray, rounds: int = 150, rate: float = 0.1) -> LineModel:
    """Maximises the likelihood of the line labels, where a document's lines carry its label.

    Forward and backward sums run over all documents at once, line by line.
    """
    model = LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    if not len(texts) or not any(len(t) for t in texts):
        model.emission[0] = 1.0
        return model
    longest = max(map(len, texts))
    x = np.zeros((longest, len(texts), FEATURES))
    there = np.zeros((longest, len(texts)))
    for n, t in enumerate(texts):
        x[: len(t), n] = t
        there[: len(t), n] = 1
    weight = np.where(good == 1, 0.5 / max(1, (good == 1).sum()), 0.5 / max(1, (good == 0).sum()))
    pairs = there[1:] * there[:-1] * weight
    truth_t = np.array([[(pairs * (good == 0)).sum(), 0], [0, (pairs * (good == 1)).sum()]])
    steps = [np.zeros(FEATURES), np.zeros((2, 2))]
    sizes = [np.zeros(FEATURES), np.zeros((2, 2))]
    for r in range(1, rounds + 1):
        e = np.stack([np.zeros((longest, len(texts))), x @ model.emission], axis=-1)
        ahead, behind = e.copy(), np.zeros_like(e)
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[t - 1][:, :, None] + model.transition, axis=1) + e[t]
            ahead[t] = np.where(there[t][:, None] > 0, step, ahead[t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(model.transition + (e[t + 1] + behind[t + 1])[:, None, :], axis=2)
            behind[t] = np.where(there[t + 1][:, None] > 0, step, 0)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total) * there
        both = np.exp(ahead[:-1][..., None] + model.transition + (e[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
        slopes = [np.einsum("tn,tnf->f", (good - content) * there * weight, x) - 1e-4 * model.emission,
                  truth_t - np.einsum("tn,tnij->ij", pairs, both) - 1e-3 * model.transition]
        for n, (value, slope) in enumerate(zip((model.emission, model.transition), slopes, strict=True)):
            steps[n] = 0.9 * steps[n] + 0.1 * slope
            sizes[n] = 0.99 * sizes[n] + 0.01 * slope**2
            value += rate * (steps[n] / (1 - 0.9**r)) / (np.sqrt(sizes[n] / (1 - 0.99**r)) + 1e-8)
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, most_docs: int = 600, most_chars: int = 8_000) -> LineModel:
    """Fits the field on at most ``most_docs`` labelled documents of each quality, of at most ``most_chars`` characters."""
    rows = labelled_texts(docs, labels, "quality", most_docs, most_chars)
    return fit_lines([text_lines(r["text"])[0] for r in rows], np.array([r["quality"] for r in rows], np.float64))


RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


def judged(docs: DataFrame, model: LineModel, least_words: int = 10, most_repeated: int = 20, least_content: float = 0.5) -> DataFrame:
    """One row per document with its counts, whether it fails the plain rules, and whether it is kept.

    A document fails the plain rules with fewer than ``least_words`` words, or
    if more than ``most_repeated`` percent of them lie in repeated windows of
    five words. Of the others those stay whose content lines hold at least
    ``least_content`` of the words. Null and empty texts have no words and fail.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = value.as_py() or ""
                words = raw_words(text)
                features, sizes, repeated_lines = text_lines(text)
                repeated = _repeated_words(words)
                share = float(sizes[model.labels(features) == 1].sum() / max(1, len(words)))
                failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
                out.append((doc, len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                            repeated_lines, repeated, failed, not failed and share >= least_content, share))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds, strict=True)], names) if out else empty

    kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()]
    names = [part.split()[0] for part in RESULT.split(", ")]
    empty = pa.RecordBatch.from_arrays([pa.array([], t) for t in kinds], names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, RESULT)


def content_only(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` that are kept. Rows that share a doc_id stay if one of them is kept."""
    kept = judged(docs, model).where("kept").select(F.col("doc_id").alias("__doc")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("__doc")), "left_semi")
