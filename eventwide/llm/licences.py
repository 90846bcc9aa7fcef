"""Find licence notices in texts with a positional index of rare words.

Each notice has a key phrase that must be there in full. The index maps the rarest words of the key
phrases (by inverse document frequency over all texts) to their places in the notices. In a text, such
words point to where the notice would have to start. A start to which all of them agree is scored by the
words that stand at their place. Since no notice counts without its key phrase, this finds the same as
trying every notice at every word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Short phrases that are a sign of a licence wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices of common licences: label, text, and the phrase that must be there.
NOTICES = (
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        "source and binary forms",
    ),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "public license version 3"),
    (
        "gpl-or-later",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation",
        "gnu general public license",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "with or without fee",
    ),
    ("mit", "released under the mit license", "mit license"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files",
        "free of charge to any person",
    ),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
        "mozilla public license",
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)
# The rarest words of a key phrase that are looked up, and the share of a notice's words that must be in place.
RARE_WORDS = 4
LEAST_SCORE = 0.75
# The most text that a table of notices may hold, since every executor gets all of it.
NOTICE_BYTES = 32_000_000

_SEPARATED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Words of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_SEPARATED).split()


@dataclass(frozen=True)
class _Template:
    label: str
    words: list[bytes]
    key: list[bytes]
    key_at: int
    phrase: bool


def read_notices(table: DataFrame) -> list[tuple[str, str, str]]:
    """The notices of a table with ``label``, ``text`` and ``key`` (a phrase of the text that must be there).

    Rows with a null are left out. Raises ``ValueError`` above ``NOTICE_BYTES`` of text.
    """
    table = table.select("label", "text", "key").dropna()
    size = table.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > NOTICE_BYTES:
        raise ValueError(f"the notices hold {size} bytes of text, more than {NOTICE_BYTES}")
    return [tuple(r) for r in table.collect()]


def _template(label: str, text: str, key: str, phrase: bool = False) -> _Template:
    words, part = plain_words(text), plain_words(key)
    at = next((i for i in range(len(words)) if part and words[i : i + len(part)] == part), None)
    if at is None:
        raise ValueError(f"the notice {label!r} lacks its key phrase {key!r}")
    return _Template(label, words, part, at, phrase)


def _templates(notices: Iterable[tuple[str, str, str]]) -> list[_Template]:
    return [_template(label, text, text, True) for text, label in PHRASES.items()] + [_template(*n) for n in notices]


class LicenceIndex:
    """Looks up notices by their rarest words; ``frequency`` has the texts that hold each word."""

    def __init__(self, templates: list[_Template], frequency: dict[bytes, int]):
        self.templates = templates
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for t, template in enumerate(self.templates):
            places = range(template.key_at, template.key_at + len(template.key))
            rare = sorted(places, key=lambda i: (frequency.get(template.words[i], 0), template.words[i], i))
            # Only one word points to a short phrase.
            rare = rare[: 1 if template.phrase else RARE_WORDS]
            self.needed.append(len(rare))
            for i in rare:
                self.postings[template.words[i]].append((t, i))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, str]], dict[str, float]]:
        """The places of the short phrases with their labels; the notices' labels with scores."""
        starts: dict[tuple[int, int], int] = defaultdict(int)
        postings = self.postings
        for i in [i for i, w in enumerate(words) if w in postings]:
            for t, offset in postings[words[i]]:
                starts[t, i - offset] += 1
        places, found = [], {}
        for (t, start), votes in starts.items():
            template = self.templates[t]
            key_at = start + template.key_at
            if votes < self.needed[t] or key_at < 0 or words[key_at : key_at + len(template.key)] != template.key:
                continue
            if template.phrase:
                places.append((start, template.label))
                continue
            there = words[max(start, 0) : start + len(template.words)]
            same = sum(a == b for a, b in zip(template.words[max(-start, 0) :], there))
            score = same / len(template.words)
            if score >= LEAST_SCORE:
                found[template.label] = max(score, found.get(template.label, 0.0))
        return sorted(places), found


def _word_frequencies(vocabulary: set[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in vocabulary.intersection(plain_words(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"]
        )

    return run


def build_index(texts: DataFrame, notices: Iterable[tuple[str, str, str]] = NOTICES) -> LicenceIndex:
    """An index that ranks the notices' words by the number of ``texts`` (column ``text``) with them.

    ``notices`` are labels, texts and key phrases; ``read_notices`` takes them from a table. The short
    phrases are always looked for.
    """
    templates = _templates(notices)
    vocabulary = {w for t in templates for w in t.key}
    counts = texts.select(F.col("text").cast("string")).mapInArrow(_word_frequencies(vocabulary), "word binary, n bigint")
    # One row for each word of the key phrases.
    frequency = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return LicenceIndex(templates, frequency)


def find_licences(docs: DataFrame, index: LicenceIndex) -> DataFrame:
    """Scan every row of ``docs(doc_id, text)``; a null text is an empty one.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the short phrases), ``first_word`` and
    ``last_word`` (the smallest and largest word number at which one starts, else null),
    ``base_labels`` (theirs), ``labels`` (all, notices included; sorted, joined by commas) and
    ``score`` (the best match: 1 for a phrase, 0 for none).
    """
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = sent.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = plain_words(text.as_py())
                places, notices = index.find(words)
                base = {label for _, label in places}
                rows.append(
                    (
                        len(words),
                        len(places),
                        places[0][0] if places else None,
                        places[-1][0] if places else None,
                        ",".join(sorted(base)),
                        ",".join(sorted(base | notices.keys())),
                        1.0 if places else max(notices.values(), default=0.0),
                    )
                )
            kinds = (*[pa.int64()] * 4, pa.string(), pa.string(), pa.float64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double",
    )
