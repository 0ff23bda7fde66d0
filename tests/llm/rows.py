"""Small document tables that the tests build: copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

WORDS = "amber brook cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean pearl quartz ridge".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "es", "ing"]) for _ in range(words))


def documents() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 120), prose(2, 70)
    near = base.split()
    near[60] = "changed"
    return [
        (7, base), (3, base), (9, " ".join(near)), (4, prose(3, 40) + "\n" + passage), (12, passage + "  " + prose(4, 90)),
        (5, f"{prose(5, 30)}\t{passage} {prose(6, 5)}"), (20, None), (21, ""), (22, " \n\t "), (23, "one"), (24, "Ünï cödé ñandú"),
        (25, "For " * 300), (26, "For " * 120), (27, passage), (27, passage), (None, base), (None, None), (30, prose(8, 5000)),
        (31, prose(8, 5000) + " end"), (32, "x" * 5000), (33, prose(9, 49)), (34, prose(9, 49)), (35, prose(10, 50)), (36, prose(10, 50)),
    ]
