from __future__ import annotations

import random

import pytest

#: Names that operators might use for columns of their own.
CLASHING = ("fp", "words", "tokens", "key", "node", "start", "n", "epoch", "score", "_id")


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (id, text) pairs, with extra columns whose names may clash."""
    def build(rows):
        table = spark.createDataFrame(list(rows), "doc_id long, text string")
        return table.selectExpr("*", "'en' as lang", "'web' as source",
                                *(f"'extra' as `{c}`" for c in CLASHING))
    return build


def _words(draw: random.Random, syllables: str, n: int) -> list[str]:
    parts = syllables.split()
    return ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(n)]


def article(seed: int) -> str:
    """A made-up text of 20 lines, whose words have syllables of their own."""
    draw = random.Random(seed)
    return "\n".join(" ".join(_words(draw, "lo ren ta mi sel vor an die ku pas ter gim", 15)) for _ in range(20))


def advert(seed: int) -> str:
    """A made-up advert, as long as an article."""
    draw = random.Random(seed)
    return "\n".join(" ".join(_words(draw, "BUY! win$ 4free click >> xx zz qq !!! hot", 15)) for _ in range(20))


#: Made-up texts: nothing, white space only, one word, letters beyond ASCII, a repeated row.
ODD_ROWS = [(1, None), (2, ""), (3, " \t\n "), (4, "word"), (5, "Élan Ça straße ÀB \U0001f600 x"),
            (None, "no id but some words in here"), (6, "same row"), (6, "same row"), (6, "other text")]
