"""Small tables for the tests of the text operators. All texts, addresses and
numbers are made up for these tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, rows int"


def made_up_docs(n: int = 120, seed: int = 3) -> list[tuple]:
    """Documents with copies, near copies, shared lines, null and empty texts,
    null sources, a long text, personal data and columns whose names operators use inside."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 8))) for _ in range(400)] + ["Ünder", "ÉTÉ", "日本語"]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(30)]
    data = ["mail a.b%c@ex-ample.co.uk, x@y.z", "a@b@c.d_e@f.gh", "at 10.0.0.255 or 1.2.3.4.5.6.7.8 or 300.1.1.1",
            "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "call +1 (555) 010-9999. or +12", "0000000000000000"]
    docs: list[tuple] = []
    for i in range(n):
        kind = rng.random()
        if docs and kind < 0.15:
            text = rng.choice(docs)[1]
            text = text.upper() if text and text.isascii() and kind < 0.05 else text
        elif docs and kind < 0.3:
            old = (rng.choice(docs)[1] or "x").split(" ")
            old[rng.randrange(len(old))] = rng.choice(words)
            text = " ".join(old)
        else:
            text = "\n".join(rng.choice(lines) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(0, 40)))
                             for _ in range(rng.randint(1, 6)))
            text += "\n" + rng.choice(data) if rng.random() < 0.3 else ""
        docs.append((i, text, "en", rng.choice(["a", "b", "B", "ü", None, "a"]), len(text or ""), "x", 1))
    odd = [None, "", " \t\n", "one", "\n\n", "word " * 30_000, "x" * 50_000, "same line of text\nsame line of text",
           "  Same Line of TEXT\t"]
    return docs + [(n + i, t, None, None, None, None, None) for i, t in enumerate(odd)]
