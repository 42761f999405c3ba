"""Phrase lists against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from tripmeter.llm.collocations import collocations


def counted(texts: list[tuple]) -> tuple[dict, dict]:
    """Phrases of one to three words by language, and all words of each."""
    phrases, words = {}, Counter()
    for lang, text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            said = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(said)
            seen = phrases.setdefault(lang or "und", Counter())
            seen.update(tuple(said[i : i + n]) for n in (1, 2, 3) for i in range(len(said) - n + 1))
    return phrases, words


def expected(texts: list[tuple], top: int, min_count: int) -> list[tuple]:
    phrases, words = counted(texts)
    rows = []
    for lang, seen in phrases.items():
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in often.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    inside[part] = max(inside[part], a)
        found = []
        for p, a in often.items():
            cuts = [(1_000_000 * a * a // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * inside[p] < 50 * a:
                found.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(rows)


@pytest.mark.parametrize("top", [5, 40, 2000])
def test_equals_plain_counting(spark, top):
    chance = random.Random(top)
    stock = ["new york city", "ice cream", "of the", "Straße", "é", "x\x00y", "so", "it", "is", "New", "the", "cream", "😀"]
    texts = [(None, None), ("en", ""), ("en", " \t\n,"), ("en", "one"), ("de", "a b. a b," * 30), ("und", "ice cream " * 9)]
    for i in range(400):
        said = chance.choices(stock, k=chance.randint(1, 60))
        glue = lambda: chance.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", " "])
        texts.append((chance.choice(["en", "en", "en", "fr", None]), "".join(w + glue() for w in said)))
    texts.append(("fr", "tres long texte " * 100_000))
    docs = spark.createDataFrame([(*t, 1, 2) for t in texts], "lang string, text string, count int, phrase int")
    rows = collocations(docs.repartition(4), top=top, min_count=5).collect()
    assert sorted(map(tuple, rows)) == expected(texts, top, 5)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations(docs).count() == 0
