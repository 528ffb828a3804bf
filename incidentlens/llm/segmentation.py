"""Samples distinct SentencePiece segmentations of whole texts without replacement.

A text's lattice holds every way to cut it into pieces. Each segmentation has a
log-probability, and adding independent Gumbel noise to all of them and taking
the largest ``k`` draws ``k`` segmentations without replacement. The search
never lists them: it keeps regions of the lattice (all segmentations that share
a beginning and then differ) in a priority queue, each with the exact largest
perturbed value inside it, and always opens the best region. That bound makes
it an A-star search which opens one region per segmentation it emits.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
STOP = 0x1FFFFF
BLOCK_BYTES = 500_000


def _mixed(*parts) -> np.ndarray:
    """Uniform numbers in (0, 1) that depend on nothing but ``parts``, so neither on batches nor on tasks."""
    with np.errstate(over="ignore"):
        h = np.uint64(0)
        for part in parts:
            h = h ^ np.asarray(part).astype(np.uint64)
            h *= np.uint64(0xBF58476D1CE4E5B9)
            h += np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(31)
        h *= np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(29)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


class PieceModel:
    """The pieces of a model file as a prefix tree, each with its log-probability.

    A model of merges scores a piece by its negative rank, not by a
    log-probability; ranks are turned into one by Zipf's law. Characters that
    no piece covers become byte pieces.
    """

    def __init__(self, path: str) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(self.processor.get_piece_size())
               if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i) or self.processor.is_unused(i))]
        pieces = [self.processor.id_to_piece(i) for i in ids]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span several words are not supported")
        score = np.array([self.processor.get_score(i) for i in ids])
        if (score == np.round(score)).all():
            score = -np.log(2 - score)
            score -= np.log(np.exp(score).sum())
        self.log_prob = np.zeros(self.processor.get_piece_size())
        self.log_prob[ids] = score
        self.byte_log_prob = float(score.min()) - 1
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.processor.unk_id()
        children: dict[int, int] = {}
        end = [-1]
        for i, piece in zip(ids, pieces, strict=True):
            node = 0
            for char in piece:
                node = children.setdefault(node << 21 | ord(char), len(end))
                if node == len(end):
                    end.append(-1)
            end[node] = i
        keys = np.fromiter(children, np.int64, len(children))
        order = np.argsort(keys)
        self.keys, self.child = keys[order], np.fromiter(children.values(), np.int64, len(children))[order]
        self.piece_at = np.array(end)
        self.by_ascii = np.full((len(end), 128), -1, np.int32)  # most steps, without a search
        plain = self.keys & STOP < 128
        self.by_ascii[self.keys[plain] >> 21, self.keys[plain] & STOP] = self.child[plain]
        self.from_root = np.full(STOP + 1, -1, np.int32)
        roots = self.keys >> 21 == 0
        self.from_root[self.keys[roots]] = self.child[roots]
        spelt = [self.processor.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.processor.get_piece_size())]
        for byte, i in enumerate(self.bytes):
            if i != self.unknown:
                spelt[i] = bytes([byte])
        self.spelt_sizes = np.fromiter(map(len, spelt), np.int64, len(spelt))
        self.spelt_starts = np.cumsum(self.spelt_sizes) - self.spelt_sizes
        self.spelt = np.frombuffer(b"".join(spelt), np.uint8)
        self.leading_space = self.processor.normalize("a") != "a"

    def step(self, node: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The child of each node along a character, or -1."""
        child = self.by_ascii[node, np.minimum(code, 127)]
        other = np.flatnonzero(code > 126)
        key = node[other].astype(np.int64) << 21 | code[other]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        child[other] = np.where(self.keys[found] == key, self.child[found], -1)
        return child

    def texts(self, pieces: np.ndarray, ends: np.ndarray) -> list[str]:
        """What the pieces up to each end spell, without the space that encoding puts first."""
        sizes = self.spelt_sizes[pieces]
        done = np.append(0, np.cumsum(sizes))
        raw = self.spelt[np.repeat(self.spelt_starts[pieces] - done[:-1], sizes) + np.arange(done[-1])].tobytes()
        cuts = [0, *done[ends].tolist()]
        return [raw[a + self.leading_space : b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]

    def byte_pieces(self, char: str) -> list[int]:
        """Byte pieces of a character; the unknown piece if the model has none."""
        found = [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")]
        return [self.unknown] if self.unknown in found else found


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


@dataclass
class Lattice:
    """All cuts of some distinct chunks. Arcs are grouped by the place where they start, the longest first."""

    start_of: np.ndarray  # chunk -> its first place
    nth: np.ndarray  # place -> number of its group of arcs; -1 at the end of a chunk
    first: np.ndarray  # group -> first arc; one entry more than groups
    end: np.ndarray  # arc -> place it leads to
    piece: np.ndarray  # arc -> piece, or -1 - character if that is spelt in bytes
    group: np.ndarray  # arc -> its group
    log_share: np.ndarray  # arc -> log-probability of taking it from its start
    log_rest: np.ndarray  # arc -> log-probability of taking another one
    reached: np.ndarray  # arc -> sum of the shares of its group up to it


def build_lattice(model: PieceModel, chunks: list[str]) -> Lattice:
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks)) + 1
    start_of = np.cumsum(sizes) - sizes
    code = np.frombuffer(" ".join([*chunks, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    stops = start_of + sizes - 1
    code[stops] = STOP
    left = np.repeat(stops, sizes) - np.arange(len(code))
    places = np.flatnonzero(left)
    at, node = places, places
    depth, steps, spelt = 0, [], np.zeros(len(code), bool)
    while len(at):
        node = model.step(node, code[at + depth]) if depth else model.from_root[code[at]]
        on = np.flatnonzero(node >= 0)
        at, node = at[on], node[on]
        depth += 1
        piece = model.piece_at[node]
        whole = np.flatnonzero(piece >= 0)
        steps.append((depth, at[whole], piece[whole], model.log_prob[piece[whole]]))
        if depth == 1:
            spelt[at[whole]] = True
    bare = places[~spelt[places]]
    width = 1 + (code[bare] > 0x7F) + (code[bare] > 0x7FF) + (code[bare] > 0xFFFF)
    steps.insert(0, (1, bare, -1 - code[bare], model.byte_log_prob * width))
    # Places are put in order and arcs then go where their place's group has room: far fewer to sort than all arcs.
    places = places[np.argsort(left[places].astype(np.min_scalar_type(left.max())), kind="stable")]
    counts = np.bincount(np.concatenate([start for _, start, _, _ in steps]), minlength=len(code))[places]
    first = np.append(0, np.cumsum(counts))
    nth = np.full(len(code), -1)
    nth[places] = np.arange(len(places))
    room = np.zeros(len(code), np.int64)
    room[places] = first[:-1]
    end, piece, score = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64), np.empty(first[-1])
    for length, start, pieces, scores in reversed(steps):
        slot = room[start]
        end[slot], piece[slot], score[slot] = start + length, pieces, scores
        room[start] = slot + 1
    mass = np.zeros(len(code))  # of all ways from a place to the end of its chunk
    level = np.flatnonzero(np.diff(left[places], prepend=-1))
    for a, b in zip(level, np.append(level[1:], len(places)), strict=True):
        lo, hi = first[a], first[b]
        score[lo:hi] += mass[end[lo:hi]]
        mass[places[a:b]] = np.logaddexp.reduceat(score[lo:hi], first[a:b] - lo)
    log_share = score - np.repeat(mass[places], counts)
    share = np.exp(log_share)
    total = np.cumsum(share)
    reached = total - np.repeat(total[first[:-1]] - share[first[:-1]], counts)
    reached[first[1:] - 1] = np.inf
    with np.errstate(divide="ignore"):
        log_rest = np.log(np.where(np.repeat(counts > 1, counts), np.maximum(1 - share, 1e-300), 0))
    return Lattice(start_of, nth, first, end, piece, np.repeat(np.arange(len(places)), counts), log_share, log_rest, reached)


def _walk(lattice: Lattice, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From every place a random way to the end of its chunk: the arcs in order, and whose they are."""
    arcs, owners, step = [], [], 0
    live = np.flatnonzero(lattice.nth[places] >= 0)
    group = lattice.nth[places[live]]
    while len(live):
        drawn, arc = _mixed(seeds[live], step), lattice.first[group]
        ahead = np.flatnonzero(lattice.reached[arc] <= drawn)
        while len(ahead):
            arc[ahead] += 1
            ahead = ahead[lattice.reached[arc[ahead]] <= drawn[ahead]]
        arcs.append(arc)
        owners.append(live)
        group = lattice.nth[lattice.end[arc]]
        on = group >= 0
        live, group, step = live[on], group[on], step + 1
    if not arcs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(arcs)[order], owner[order]


def _regions(lattice: Lattice, arcs: np.ndarray, seed: int, bound: float, at: int, barred: frozenset, keep: int) -> list[tuple]:
    """The best ``keep`` regions left after ``arcs`` was taken from a region that starts to differ at ``at``."""
    share = lattice.log_share[arcs]
    before = np.cumsum(share) - share
    with np.errstate(divide="ignore", over="ignore"):
        mass = before[at:] + lattice.log_rest[arcs[at:]]
        if barred:
            group = lattice.group[arcs[at]]
            others = [a for a in range(lattice.first[group], lattice.first[group + 1]) if a != arcs[at] and a not in barred]
            mass[0] = before[at] + np.log(np.exp(lattice.log_share[others]).sum())
        best = mass - np.log(np.exp(mass - bound) - np.log(_mixed(seed, np.arange(at, len(arcs)), 7)))
    top = np.argpartition(-best, keep - 1)[:keep] if len(best) > keep else np.arange(len(best))
    return [(-best[n], at + int(n), barred if n == 0 else frozenset()) for n in top if best[n] > -np.inf]


def sample_block(model: PieceModel, texts: list[str | None], keys: np.ndarray, k: int) -> Iterator[tuple[int, int, np.ndarray, float, float]]:
    """(text, sample, pieces, log-probability, log of the inclusion probability) for up to ``k`` segmentations each."""
    numbers: defaultdict[str, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    words = []
    for text in texts:
        chunks = CHUNK.findall(model.processor.normalize(text or ""))
        words.append(np.fromiter(map(numbers.__getitem__, chunks), np.int64, len(chunks)))
    lattice = build_lattice(model, list(numbers)) if numbers else None
    spelling: dict[int, list[int]] = {}
    if lattice is not None:
        spelling = {c: model.byte_pieces(chr(-1 - c)) for c in np.unique(lattice.piece[lattice.piece < 0]).tolist()}
    queues: list[list] = [[] for _ in texts]
    found: list[list] = [[] for _ in texts]
    for r in range(k):
        places, seeds, begun = [], [], []
        drawn = _mixed(keys, r, 3) if r else -np.log(-np.log(_mixed(keys, 1)))
        from_seed = (_mixed(keys, r, 5) * 2.0**63).astype(np.uint64)
        for n, chunks in enumerate(words):
            if r == 0:
                value, head, done = float(drawn[n]), None, -1
            elif not queues[n]:
                continue
            else:
                value, path, at, barred = heapq.heappop(queues[n])
                value, (arcs, owner) = -value, found[n][path][:2]
                group = lattice.group[arcs[at]]
                barred = barred | {int(arcs[at])}
                open_arcs = [a for a in range(lattice.first[group], lattice.first[group + 1]) if a not in barred]
                shares = np.cumsum(np.exp(lattice.log_share[open_arcs]))
                arc = open_arcs[min(int(np.searchsorted(shares, drawn[n] * shares[-1])), len(open_arcs) - 1)]
                head, done = (arcs, owner, at, arc, barred), int(owner[at])
            later = lattice.start_of[chunks[done + 1 :]] if len(chunks) else np.zeros(0, np.int64)
            if head is not None:
                later = np.concatenate([[lattice.end[head[3]]], later])
            begun.append((n, value, head, max(done, 0), len(later)))
            places.append(later)
            seeds.append(np.arange(max(done, 0), max(done, 0) + len(later)).astype(np.uint64) + from_seed[n])
        if not begun:
            break
        arcs, owner = _walk(lattice, np.concatenate(places), np.concatenate(seeds)) if lattice else (np.zeros(0, np.int64),) * 2
        edges = np.searchsorted(owner, np.cumsum([0] + [b[-1] for b in begun]))
        offset = 0
        for (n, value, head, first, count), lo, hi in zip(begun, edges, edges[1:], strict=False):
            own, whose, at, barred = arcs[lo:hi], owner[lo:hi] - offset + first, 0, frozenset()
            offset += count
            if head is not None:
                old, old_owner, at, arc, barred = head
                own = np.concatenate([old[:at], [arc], own])
                whose = np.concatenate([old_owner[: at + 1], whose])
            found[n].append((own, whose, value))
            if lattice:
                for best, place, closed in _regions(lattice, own, int(keys[n]) + r, value, at, barred, k - r):
                    heapq.heappush(queues[n], (best, len(found[n]) - 1, place, closed))
    for n, samples in enumerate(found):
        limit = -queues[n][0][0] if queues[n] else -np.inf
        for r, (arcs, _, _) in enumerate(samples):
            pieces = lattice.piece[arcs] if lattice else arcs
            total = float(lattice.log_share[arcs].sum()) if lattice else 0.0
            if len(pieces) and pieces.min() < 0:
                spelt = np.flatnonzero(pieces < 0)
                letters = [spelling[c] for c in pieces[spelt].tolist()]
                counts = np.ones(len(pieces), np.int64)
                counts[spelt] = [len(x) for x in letters]
                filled = np.repeat(pieces, counts)
                filled[filled < 0] = [i for x in letters for i in x]
                pieces = filled
            over = total - limit
            included = over if over < -30 else float(np.log(-np.expm1(-np.exp(min(over, 700)))))
            yield n, r, pieces, total, included


def _sampled(docs: DataFrame, model_file: str, k: int, made: dict[str, str], make: Callable[[PieceModel, np.ndarray, np.ndarray], list[pa.Array]]) -> DataFrame:
    """Samples every text; ``make`` turns the pieces of a block, and where each sample's end, into the columns ``made``."""
    schema = {"doc_id": "long", "sample": "int", **made, "log_prob": "double", "log_inclusion": "double"}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            sizes = pa.compute.fill_null(pa.compute.binary_length(texts), 0).to_pylist()
            keys = batch.column(2).to_numpy() & 0x7FFFFFFFFFFFFFF
            start = 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (stop == start or size < BLOCK_BYTES):
                    size += sizes[stop]
                    stop += 1
                n, sample, pieces, log_prob, inclusion = zip(*sample_block(model, texts[start:stop].to_pylist(), keys[start:stop], k), strict=True)
                columns = make(model, np.concatenate(pieces).astype(np.int32), np.cumsum([len(p) for p in pieces]))
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.array(n) + start)), pa.array(sample, pa.int32()), *columns,
                                                  pa.array(log_prob, pa.float64()), pa.array(inclusion, pa.float64())], list(schema))
                start = stop

    return (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id"))
            .mapInArrow(rows, ", ".join(f"{name} {kind}" for name, kind in schema.items())))


def _lists(pieces: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(pieces))


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2) -> DataFrame:
    """Up to ``k`` distinct segmentations of each whole text, best perturbed value first.

    Columns: doc_id, sample, pieces, log_prob and log_inclusion, the log of the
    probability that a segmentation exceeds the first value left out, which
    makes weighted sums over the samples unbiased. Draws depend on doc_id alone:
    reruns and repeated rows agree. Null and empty texts have one segmentation,
    without pieces. Texts with fewer than ``k`` segmentations get all of them,
    each with inclusion 1. An empty table gives no rows.

    ``model_file`` must exist on every worker.
    """
    return _sampled(docs, model_file, k, {"pieces": "array<int>"}, lambda _, pieces, ends: [_lists(pieces, ends)])


def sampled_spellings(docs: DataFrame, model_file: str, k: int = 2) -> DataFrame:
    """As :func:`sampled_segmentations`, with n_pieces and the text that the pieces decode to after ``pieces``.

    Decoding where the pieces are drawn saves sending them back to Python, for
    checks that every sample still spells its document.
    """
    def texts(model: PieceModel, pieces: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
        return [_lists(pieces, ends), pa.array(np.diff(ends, prepend=0).astype(np.int32)), pa.array(model.texts(pieces, ends), pa.string())]

    return _sampled(docs, model_file, k, {"pieces": "array<int>", "n_pieces": "int", "text": "string"}, texts)


def decoded(samples: DataFrame, model_file: str) -> DataFrame:
    """The text that each row's pieces spell, beside the sampler's other columns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.slice(part, 500)
                sizes = pa.compute.list_value_length(some.column(2)).to_numpy()
                texts = model.texts(some.column(2).flatten().to_numpy(), np.cumsum(sizes))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.compute.list_value_length(some.column(2)), some.column(3), some.column(4), pa.array(texts, pa.string())],
                    ["doc_id", "sample", "n_pieces", "log_prob", "log_inclusion", "text"])
    return samples.mapInArrow(rows, "doc_id long, sample int, n_pieces int, log_prob double, log_inclusion double, text string")
