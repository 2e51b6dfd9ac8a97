"""Find the target most like a value without scoring every target.

Two texts share at most as many characters, in any order, as both have of
each.  That bounds their score from above.  The bounds of a value against all
targets are a few array operations; targets are then scored from the highest
bound down, until no bound left reaches the best score found.  The result is
that of scoring every target.
"""

from __future__ import annotations

import numpy as np

from . import fuzzy

# Targets scored between two looks at the bounds.
STEP = 16


class Targets:
    """A list of targets prepared for one of the scorers ``token_sort`` and
    ``partial``.  ``pairs`` holds (original, lower-cased) texts."""

    def __init__(self, pairs: list[tuple[str, str]], scorer: str) -> None:
        pairs = sorted(pairs)
        self.originals = [original for original, _ in pairs]
        self.whole = scorer == "token_sort"
        self.score = fuzzy.ratio if self.whole else fuzzy.partial
        self.texts = [self._prepared(lowered) for _, lowered in pairs]
        self.lengths = np.array([len(t) for t in self.texts], np.int64)
        # For each character how often each target has it.
        self.counts: dict[str, np.ndarray] = {}
        for i, text in enumerate(self.texts):
            for ch in text:
                if ch not in self.counts:
                    self.counts[ch] = np.zeros(len(pairs), np.int32)
                self.counts[ch][i] += 1

    def _prepared(self, lowered: str) -> str:
        return " ".join(sorted(lowered.split())) if self.whole else lowered

    def bounds(self, value: str) -> np.ndarray:
        """An upper bound of the score of ``value`` against each target."""
        shared = np.zeros(len(self.texts), np.int64)
        for ch in set(value):
            if ch in self.counts:
                shared += np.minimum(self.counts[ch], value.count(ch))
        n = len(value)
        if self.whole:
            total = self.lengths + n
        else:
            # A window has no more in common than the texts, and is at least
            # as long as what it has in common.
            total = np.minimum(self.lengths, n) + shared
        return np.where((self.lengths == 0) & (n == 0), 100.0, 200.0 * shared / np.maximum(total, 1))

    def best(self, value: str, above: float = -1.0) -> tuple[float, str | None]:
        """The highest score of a lower-cased ``value`` and the lowest target
        that reaches it.  Scores of ``above`` or less are not sought: if there
        is no higher one, the result is ``(0, None)``."""
        value = self._prepared(value)
        bounds = self.bounds(value)
        best, found = above, None
        left = np.flatnonzero(bounds > above)
        while len(left):
            if len(left) > STEP:
                top = np.argpartition(-bounds[left], STEP)
                now, left = left[top[:STEP]], left[top[STEP:]]
            else:
                now, left = left, left[:0]
            for i in now[np.argsort(-bounds[now], kind="stable")].tolist():
                if bounds[i] < best:
                    break
                score = self.score(self.texts[i], value)
                if score > best or (score == best and found is not None and i < found):
                    best, found = score, i
            left = left[bounds[left] >= best]
        return (0.0, None) if found is None else (best, self.originals[found])
