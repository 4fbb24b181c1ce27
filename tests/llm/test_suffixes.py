import random

import numpy as np
from pricewright.llm.suffixes import share_prefix, suffix_array


def test_suffixes_are_sorted_to_the_depth():
    rng = random.Random(4)
    texts = [b"", b"a", b"banana", b"x" * 300, b"ab" * 90, b"\x00\x00\xff\x00", "déjà vu ".encode() * 9]
    texts += [bytes(rng.choices(b"abc", k=rng.randint(1, 60))) * rng.randint(1, 4) for _ in range(300)]
    for text in texts:
        for depth in (8, 20):
            found = suffix_array(np.frombuffer(text, np.uint8), depth).tolist()
            assert sorted(found) == list(range(len(text)))
            keys = [text[i:i + depth].ljust(depth, b"\0") for i in found]
            assert keys == sorted(keys), text
            whole = [i for i in found if i + depth <= len(text)]
            if whole:
                same = share_prefix(np.frombuffer(text, np.uint8), np.array(whole), depth).tolist()
                assert same == [False] + [text[a:a + depth] == text[b:b + depth] for a, b in zip(whole, whole[1:])]
