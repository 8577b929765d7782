"""Small corpora that the tests make up: copies, edited copies, shared passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, n bigint"


def made_up_rows(n: int = 120, seed: int = 5) -> list[tuple]:
    """Rows with columns ``key`` and ``n`` besides, whose names operators use inside."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefgh", k=pick.randint(1, 7))) for _ in range(900)]
    text = lambda k: " ".join(pick.choices(words, k=k))
    passage = text(70)
    texts: list[str | None] = [None, "", " \t\n ", "one", "one two", "Ünïcode 漢字 \x1f x " * 4, "same " * 3000, "\n\n\n"]
    while len(texts) < n:
        kind = pick.random()
        if kind < 0.35 or len(texts) < 12:
            texts.append("\n".join(text(pick.choice([2, 9, 30, 60])) for _ in range(pick.randint(1, 6))))
        elif kind < 0.5:
            texts.append(pick.choice(texts))
        elif kind < 0.85:
            parts = (pick.choice(texts[8:]) or "").split(" ")
            for _ in range(max(1, len(parts) // pick.choice([15, 40, 90]))):
                parts[pick.randrange(len(parts))] = pick.choice(words)
            texts.append(" ".join(parts))
        else:
            texts.append(text(40) + "\n" + passage + "\n" + text(15))
    rows = [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "a", "b", None]), len(t or ""), "k", 1) for i, t in enumerate(texts)]
    return rows + [rows[20], rows[30], (None, texts[20], None, None, None, None, None), (None, None, None, None, None, None, None)]
