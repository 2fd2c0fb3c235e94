"""Small made-up documents for the corpus tests, odd ones among them."""

import random

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pe", "ro", "sa", "ti", "vu") for b in ("den", "lor", "mis", "tan", "ver", "zul")]
SCHEMA = "doc_id bigint, text string, lang string, source string, copies int"


def prose(rng: random.Random, n: int) -> str:
    words = [rng.choice(WORDS) for _ in range(n)]
    return "".join(w + ("\n" if i % 9 == 8 else " ") for i, w in enumerate(words)).strip()


def documents(seed: int = 0, n: int = 40) -> list[tuple]:
    """Texts of all kinds: null, empty, blank, exact and near copies, a long
    run of one letter, text beyond ASCII, and a repeated row."""
    rng = random.Random(seed)
    rows = [(i, prose(rng, rng.randint(1, 200)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", None]), 7) for i in range(n)]
    body = rows[3][1]
    rows += [(n, None, None, None, None), (n + 1, "", "en", "a", 7), (n + 2, " \n\t ", "en", "a", 7), (n + 3, body, "en", "b", 7),
             (n + 4, body + " end", "en", "b", 7), (n + 5, "x" * 700, "en", "b", 7), (n + 6, "päi 木 x  " * 60, "fr", "é", 7),
             (n + 7, prose(rng, 50) + "\n" + body, "en", "a", 7)]
    return [*rows, rows[5]]
