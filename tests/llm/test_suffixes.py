import random

import numpy as np
import pytest

from pubsentry.llm.suffixes import suffix_array


def naive(symbols):
    return sorted(range(len(symbols)), key=lambda i: symbols[i:])


@pytest.mark.parametrize("letters", [1, 2, 3, 26, 300])
def test_matches_sorting_whole_suffixes(letters):
    rng = random.Random(letters)
    for n in [0, 1, 2, 3, 7, 40, 200]:
        for _ in range(60 if n < 100 else 10):
            text = [rng.randrange(letters) for _ in range(n)]
            assert suffix_array(np.array(text, np.int64)).tolist() == naive(text)


def test_periodic_and_repeated_texts():
    for text in ["abab" * 30, "aab" * 40 + "aabb", "mississippi" * 5, "a" * 100 + "b", "b" + "a" * 100]:
        assert suffix_array(np.frombuffer(text.encode(), np.uint8)).tolist() == naive(text)
