"""Mining phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter

from eventwide.llm.phrases import fixed_phrases

SCHEMA = "doc_id long, lang string, text string, gram int, count int"


def plain_phrases(rows, minimum, share, top):
    """Every run of one to four words, counted and compared one by one."""
    counts = {}
    for _, lang, text, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        n = sum(c for g, c in found.items() if len(g) == 1)
        kept = []
        for gram, a in found.items():
            if len(gram) < 2 or a < minimum:
                continue
            inside = (
                c for g, c in found.items()
                if len(g) > len(gram) and any(g[i : i + len(gram)] == gram for i in range(len(g)))
            )
            if any(100 * c >= share * a for c in inside if c >= minimum):
                continue
            cuts = [(2000000 * a // (found[gram[:k]] + found[gram[k:]]), k) for k in range(1, len(gram))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(gram).encode(), found[gram[:k]], found[gram[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_phrases_equal_those_of_counting_every_run(spark):
    chance = random.Random(3)
    words = ["The", "the", "of", "ÉTÉ", " x", "a\tb", "red", "fox", "end.", "so,\nso"]
    rows = [
        (i, chance.choice(["en", "fr", None]), " ".join(chance.choices(words, range(10, 0, -1), k=chance.randrange(60))), 0, 0)
        for i in range(150)
    ]
    rows += [(200, "en", "one fixed run of words " * 3000, 0, 0), (201, "en", None, 0, 0), (201, "de", "", 0, 0), (202, "es", "?!", 0, 0)]
    rows += [rows[0]] * 40
    docs = spark.createDataFrame(rows, SCHEMA)
    for share, top in ((80, 2000), (101, 7)):
        got = sorted(map(tuple, fixed_phrases(docs, 5, share, top).collect()))
        assert got == plain_phrases(rows, 5, share, top)


def test_no_texts_give_no_phrases(spark):
    assert fixed_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
