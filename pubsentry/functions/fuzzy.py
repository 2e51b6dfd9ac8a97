"""Exact fuzzy string scores built on the longest common subsequence (LCS).

``ratio(a, b) = 200 * LCS(a, b) / (len(a) + len(b))`` with lengths in code
points (100 when both are empty).  The LCS uses the bit-parallel recurrence
of Allison & Dix (1986) in the form given by Hyyrö (2004):  for each
character ``c`` of the text, ``u = S & M[c]`` and ``S = (S + u) | (S - u)``;
the LCS is the number of zero bits left in the pattern-length window of
``S``.  Python integers make the bit vector as long as the pattern needs.

Each score is computed with one division and compared unrounded, so a value
exactly on a threshold lands on the right side.

These are small per-value helpers.  Spark decides where they run: the
``*_udf`` factories in :mod:`pubsentry.functions.udfs` wrap them in Arrow
batched pandas UDFs that are applied to distinct values only where possible.
"""

from __future__ import annotations


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    bit = 1
    for ch in pattern:
        masks[ch] = masks.get(ch, 0) | bit
        bit <<= 1
    return masks


def _lcs_with_masks(masks: dict[str, int], m: int, text: str) -> int:
    full = (1 << m) - 1
    s = full
    get = masks.get
    for ch in text:
        bits = get(ch)
        if bits:
            u = s & bits
            s = ((s + u) | (s - u)) & full
    return m - s.bit_count()


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings, in code
    points."""
    if not a or not b:
        return 0
    # The loop runs once per text character; use the shorter as the text.
    if len(a) < len(b):
        a, b = b, a
    return _lcs_with_masks(_masks(a), len(a), b)


def ratio(a: str, b: str) -> float:
    """``200 * LCS / (len(a) + len(b))``; 100 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 100.0
    return 200.0 * lcs_length(a, b) / total


def _sorted_tokens(s: str) -> str:
    return " ".join(sorted(s.split()))


def token_sort(a: str, b: str) -> float:
    """Ratio of both strings after sorting their white-space tokens."""
    return ratio(_sorted_tokens(a), _sorted_tokens(b))


def token_set(a: str, b: str) -> float:
    """Token-set score: 0 if either side has no tokens; otherwise the best of
    ratio(x, y), ratio(s, x) and ratio(s, y), where s holds the sorted shared
    tokens and x, y continue s with the sorted tokens found only in a or b."""
    ta, tb = set(a.split()), set(b.split())
    if not ta or not tb:
        return 0.0
    shared = sorted(ta & tb)
    only_a = sorted(ta - tb)
    only_b = sorted(tb - ta)
    s = " ".join(shared)
    x = " ".join(shared + only_a)
    y = " ".join(shared + only_b)
    return max(ratio(x, y), ratio(s, x), ratio(s, y))


def _shared_in_windows(short: str, long: str) -> list[int]:
    """For each window of ``long`` as long as ``short``, how many characters
    the two have in common in any order.  The count is carried from window to
    window: one character enters, one leaves."""
    m = len(short)
    spare: dict[str, int] = {}
    for ch in short:
        spare[ch] = spare.get(ch, 0) + 1
    shared, out = 0, []
    for i, ch in enumerate(long):
        if ch in spare:
            shared += spare[ch] > 0
            spare[ch] -= 1
        if i >= m:
            left = long[i - m]
            if left in spare:
                spare[left] += 1
                shared -= spare[left] > 0
        if i >= m - 1:
            out.append(shared)
    return out


def _partial_one_way(short: str, long: str, best: float) -> float:
    """Best ratio of ``short`` against every window of ``long`` as long as
    ``short``, and every prefix and suffix of ``long`` shorter than that."""
    m, n = len(short), len(long)
    masks = _masks(short)
    # A window is scored only if the characters it shares could win; those
    # that share most come first, so that the others are soon ruled out.
    shared = _shared_in_windows(short, long)
    for i in sorted(range(n - m + 1), key=shared.__getitem__, reverse=True):
        if 200.0 * shared[i] / (m + m) <= best:
            break
        score = 200.0 * _lcs_with_masks(masks, m, long[i : i + m]) / (m + m)
        if score > best:
            best = score
            if best >= 100.0:
                return best
    for k in range(m - 1, 0, -1):
        # ratio(short, w) <= 200 * k / (m + k) for a window of length k < m.
        if 200.0 * k / (m + k) <= best:
            break
        for w in (long[:k], long[n - k :]):
            score = 200.0 * _lcs_with_masks(masks, m, w) / (m + k)
            if score > best:
                best = score
    return best


def partial(a: str, b: str) -> float:
    """Partial score: the shorter string against the windows of the longer
    (see :func:`_partial_one_way`); equal lengths are tried both ways round.
    0 if exactly one side is empty, 100 if both are."""
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 100.0
    if la == 0 or lb == 0:
        return 0.0
    best = 0.0
    if la <= lb:
        best = _partial_one_way(a, b, best)
    if lb <= la and best < 100.0:
        best = _partial_one_way(b, a, best)
    return best
