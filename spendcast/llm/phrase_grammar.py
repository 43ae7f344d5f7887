"""A run-length grammar of a sequence, made by recompression, that tells how far two places agree.

Rounds alternate: block compression turns each stretch of one symbol into a symbol of its own, pair
compression turns each left symbol before a right one into one (a hash deals the symbols out).
Equal stretches of the sequence are compressed alike but for a few symbols at their ends, so two
places are compared in a few steps per round instead of word by word (Jeż, "Recompression", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendcast.llm.word_hashes import mix

# Sequences of at most so many symbols are not compressed any more.
TOP_SYMBOLS = 16

Places = tuple[np.ndarray, np.ndarray, np.ndarray]  # numbers of comparisons, and where they stand


@dataclass
class Level:
    """The sequence after some rounds, and how the next round joins its symbols."""

    symbols: np.ndarray
    blocks: bool = False
    parents: np.ndarray | None = None  # place of each symbol's parent on the next level
    firsts: np.ndarray | None = None  # first symbol of each parent, with their number last

    def aligned(self, places: np.ndarray, forward: bool) -> np.ndarray:
        """Whether a comparison enters the symbol's parent at its near end."""
        parents = self.parents[places]
        return (self.firsts[parents] if forward else self.firsts[parents + 1] - 1) == places

    def passed(self, one: np.ndarray, other: np.ndarray, forward: bool) -> Places:
        """Both places after equal symbols that can be passed at once: what the blocks have left."""
        if not self.blocks:
            step = np.ones(len(one), dtype=np.int64)
        elif forward:
            step = np.minimum(*(self.firsts[self.parents[x] + 1] - x for x in (one, other)))
        else:
            step = np.minimum(*(x - self.firsts[self.parents[x]] + 1 for x in (one, other)))
        return (one + step, other + step) if forward else (one - step, other - step)


def _numbered(keys: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """Symbols from ``free`` on, equal for equal keys, and the next free one."""
    distinct, found = np.unique(keys, return_inverse=True)
    return found + free, free + len(distinct)


def _joined(level: Level, free: int, salt: int) -> tuple[Level, int]:
    """The next level, and the next free symbol."""
    symbols = level.symbols
    if level.blocks:
        starts = np.concatenate([[True], symbols[1:] != symbols[:-1]])
    else:
        left = mix(symbols.astype(np.uint64) + np.uint64(salt << 40)) & np.uint64(1) == 0
        starts = ~np.concatenate([[False], left[:-1] & ~left[1:]])
    firsts = np.flatnonzero(starts)
    sizes = np.diff(firsts, append=len(symbols))
    new, several = symbols[firsts], np.flatnonzero(sizes > 1)
    at = firsts[several]
    keys = symbols[at] * (len(symbols) + 1) + sizes[several] if level.blocks \
        else symbols[at] * free + symbols[at + 1]
    new[several], free = _numbered(keys, free)
    level.firsts = np.append(firsts, len(symbols))
    level.parents = np.cumsum(starts) - 1
    return Level(new, blocks=not level.blocks), free


class PhraseGrammar:
    """The grammar of ``symbols`` (whole numbers from 0), which takes a few times their memory."""

    def __init__(self, symbols: np.ndarray):
        self.levels = [Level(symbols.astype(np.int64), blocks=True)]
        free = int(symbols.max(initial=0)) + 1
        while len(self.levels[-1].symbols) > TOP_SYMBOLS:
            level, free = _joined(self.levels[-1], free, len(self.levels))
            self.levels.append(level)
        self.levels[-1].blocks = False

    def agreement(self, one: np.ndarray, other: np.ndarray, forward: bool = True) -> np.ndarray:
        """How many symbols agree from places ``one`` and ``other`` on (or back from them).

        Each pair of places has to meet a difference before the sequence ends, so the sequence needs
        a symbol of its own at either end.
        """
        rising, differing = (np.arange(len(one)), one, other), []
        for number in range(len(self.levels)):
            rising, found = self._rise(number, rising, forward)
            differing.append(found)
            if not len(rising[0]):
                break
        falling = differing.pop()
        while differing:
            level = self.levels[len(differing) - 1]
            ends = level.firsts if forward else level.firsts[1:] - 1
            numbers, *places = falling
            falling = self._pass_equal(level, numbers, *(ends[x] for x in places), forward)
            falling = tuple(map(np.concatenate, zip(falling, differing.pop())))
        ends = np.empty(len(one), dtype=np.int64)
        ends[falling[0]] = falling[1]
        return ends - one if forward else one - ends

    def _rise(self, number: int, places: Places, forward: bool) -> tuple[Places, Places]:
        """Pass equal symbols until whole parents agree. Returns the comparisons that go on with
        those, and the ones that met a difference before."""
        level, up, differing = self.levels[number], [], []
        symbols = level.symbols
        while len(places[0]):
            equal = symbols[places[1]] == symbols[places[2]]
            differing.append(tuple(x[~equal] for x in places))
            numbers, one, other = (x[equal] for x in places)
            if level.parents is not None:
                parents = level.parents[one], level.parents[other]
                above = self.levels[number + 1].symbols
                whole = level.aligned(one, forward) & level.aligned(other, forward) \
                    & (above[parents[0]] == above[parents[1]])
                up.append((numbers[whole], parents[0][whole], parents[1][whole]))
                numbers, one, other = (x[~whole] for x in (numbers, one, other))
            places = (numbers, *level.passed(one, other, forward))
        none = (np.zeros(0, dtype=np.int64),) * 3
        return tuple(tuple(map(np.concatenate, zip(none, *x))) for x in (up, differing))

    @staticmethod
    def _pass_equal(level: Level, numbers: np.ndarray, one: np.ndarray, other: np.ndarray,
                    forward: bool) -> Places:
        """Move on to the first symbols that differ."""
        open_ = np.arange(len(numbers))
        while len(open_):
            open_ = open_[level.symbols[one[open_]] == level.symbols[other[open_]]]
            one[open_], other[open_] = level.passed(one[open_], other[open_], forward)
        return numbers, one, other
