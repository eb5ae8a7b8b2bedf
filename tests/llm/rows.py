"""Small invented text tables for the tests, and plain-Python definitions of words and shingles."""

from __future__ import annotations

import random
import re

DOCUMENTS = "doc_id long, text string, lang string, seed string, words string, count int"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    found = words(text)
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def sentence(seed: int, n: int) -> str:
    """Invented prose of n words."""
    pick = random.Random(seed)
    return " ".join(pick.choice("ra no ti ve lo mu sa").strip() + pick.choice(["", "ka", "lin", "dor", "é"]) + str(pick.randrange(90)) for _ in range(n))


def odd_documents(spark, texts=()):
    """Null, empty, short and repeated texts with column names that operators use themselves, then ``texts``."""
    odd = [None, "", " \t\n", "One", "one ONE one", "a\x00b ▁ \U0001F600  double  space", "no" + "o" * 3000, sentence(1, 60), sentence(1, 60)]
    return spark.createDataFrame([(i, t, None, "x", "y", 1) for i, t in enumerate([*odd, *texts])], DOCUMENTS)
