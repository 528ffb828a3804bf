"""Orders suffixes of a byte array by deep-shallow sorting."""

from __future__ import annotations

import numpy as np

WORD = 8


class BlindTrie:
    """A trie over strings that stores only where they branch; one lookup compares one whole string.

    Going down reads just the branching bytes. The leaf that this ends at shares
    the longest prefix with the new string, so comparing with it shows where
    the new string belongs.
    """

    def __init__(self, first: bytes, item: int) -> None:
        self.root: list = [None, first, [item]]  # a leaf: no depth, its string, its items

    def add(self, string: bytes, item: int) -> None:
        node = self.root
        while node[0] is not None:
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        near = node[1]
        if near == string:
            node[2].append(item)
            return
        differs = next(n for n in range(len(string)) if near[n] != string[n])
        node = self.root
        while node[0] is not None and node[0] < differs:
            node = node[1][string[node[0]]]
        leaf = [None, string, [item]]
        if node[0] == differs:
            node[1][string[differs]] = leaf
        else:
            node[:] = [differs, {near[differs]: list(node), string[differs]: leaf}, None]

    def groups(self) -> list[list[int]]:
        """The items of equal strings together, in order of the strings."""
        found, todo = [], [self.root]
        while todo:
            node = todo.pop()
            if node[0] is None:
                found.append(node[2])
            else:
                todo.extend(child for _, child in sorted(node[1].items(), reverse=True))
        return found


def suffix_order(text: np.ndarray, starts: np.ndarray, length: int, shallow: int = 32) -> tuple[np.ndarray, np.ndarray]:
    """``starts`` in order of the ``length`` bytes that follow each, and the number of each one's class of equal strings.

    Multikey quicksort, with eight bytes as one character, sorts up to
    ``shallow`` bytes deep: each pass only goes on with groups that still tie.
    Groups that tie all the way have long common prefixes; blind tries order
    those. ``text`` must go on for ``length`` bytes after each start.
    """
    padded = np.append(text, np.zeros(WORD, np.uint8)).astype(np.uint64)
    words = np.zeros(len(text) + 1, np.uint64)
    for n in range(WORD):
        words |= padded[n : n + len(words)] << np.uint64(8 * (WORD - 1 - n))
    order = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)  # number of the first place of each one's group
    tied = np.arange(len(starts))
    for depth in range(0, min(shallow, length - length % WORD), WORD):
        if not len(tied):
            break
        key = words[starts[order[tied]] + depth]
        sort = np.lexsort((key, group[tied]))
        order[tied], key, own = order[tied][sort], key[sort], group[tied][sort]
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        group[tied] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        alone = new & np.append(new[1:], True)
        tied = tied[~alone]
    raw = text.tobytes()
    cuts = np.flatnonzero(np.diff(group[tied], prepend=-1, append=-1)) if len(tied) else []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        items = order[tied[a:b]].tolist()
        strings = [raw[s : s + length] for s in starts[items].tolist()]
        if strings.count(strings[0]) == len(strings):
            continue
        trie = BlindTrie(strings[0], items[0])
        for string, item in zip(strings[1:], items[1:], strict=True):
            trie.add(string, item)
        place = int(tied[a])
        for equal in trie.groups():
            order[place : place + len(equal)] = equal
            group[place : place + len(equal)] = place
            place += len(equal)
    return starts[order], group
