"""Byte-level BPE encoding and decoding in linear time, equal to applying every merge in order.

A text is split into pieces, as the vocabulary was trained. Inside a piece, an Aho-Corasick
automaton gives the longest token at a position. It is taken if it is *compatible* with the token
before it: merging the two pieces of text together would give just these two tokens. If not, the
next shorter token is tried, and if none fits, the last token is taken back. Positions that failed
are never tried again, which bounds the work. Decoding looks up each token's bytes by its offset.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

# How byte-level vocabularies split text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Letters and digits that Unicode gained after version 16. Tokenizer libraries still split text by
# that version, so these count as neither.
RECENT = (
    "\\u0558\\u058B-\\u058C\\u088F\\u0C5C\\u0CDC\\u208F\\u209D-\\u209F\\uA7CE-\\uA7CF\\uA7D2\\uA7D4\\uA7DD\\uA7E2\\uA7F1"
    "\\uAB6C-\\uAB6D\\U000107BB-\\U000107BF\\U00010940-\\U00010959\\U00010EC5-\\U00010EC7\\U00010ED9-\\U00010EEE"
    "\\U00011B0A\\U00011DB0-\\U00011DDB\\U00011DE0-\\U00011DE9\\U00011DF1\\U0001246F\\U00012475-\\U0001247F"
    "\\U00012550-\\U00012686\\U00016EA0-\\U00016EB8\\U00016EBB-\\U00016ED3\\U00016FF2-\\U00016FF6\\U000187F8-\\U000187FF"
    "\\U00018CD6-\\U00018CDA\\U00018D09-\\U00018D20\\U00018D80-\\U00018DF2\\U00018E00-\\U00019191\\U000191A0-\\U000191D2"
    "\\U0001B123-\\U0001B128\\U0001B168\\U0001D6A6\\U0001DF1F-\\U0001DF24\\U0001DF2B-\\U0001DF81\\U0001DF90-\\U0001DF96"
    "\\U0001DFCD-\\U0001DFFF\\U0001E6C0-\\U0001E6DE\\U0001E6E0-\\U0001E6E2\\U0001E6E4-\\U0001E6E5\\U0001E6E7-\\U0001E6ED"
    "\\U0001E6F0-\\U0001E6F4\\U0001E6FE-\\U0001E6FF\\U0002B73A-\\U0002B73F\\U0002B81E\\U0002CEA2-\\U0002CEAD"
    "\\U000323B0-\\U00033479\\U0003D000-\\U0003FC3F"
)
# Encoded pieces, and checked pairs of tokens, that one Python process remembers.
REMEMBERED = 200_000
# A pair of ids is kept as one number: the left one above this many bits.
_PAIR = 20


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a ``tokenizer.json`` (byte-level BPE)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        raw = {token: bytes(letters[c] for c in token) for token in ids}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes: list[bytes] = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = raw[token]
        for content, i in self.special.items():
            self.bytes[i] = content.encode()
        self._automaton = ahocorasick.Automaton()
        by_text = {}
        for token, i in ids.items():
            key = raw[token].decode("latin-1")
            self._automaton.add_word(key, i)
            by_text[key] = i
        self._automaton.make_automaton()
        self._shorter = [-1] * size
        for key, i in by_text.items():
            for end in range(len(key) - 1, 0, -1):
                if key[:end] in by_text:
                    self._shorter[i] = by_text[key[:end]]
                    break
        # Each merge: the pair, when it happens, what it makes. A token's halves come from its merge.
        self._merged: dict[int, int] = {}
        self._rank = [-1] * size
        self._halves = [(i, i) for i in range(size)]
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made = ids[left + right]
            self._merged[ids[left] << _PAIR | ids[right]] = rank
            if self._rank[made] < 0:
                self._rank[made] = rank
                self._halves[made] = (ids[left], ids[right])
        self._compatible: dict[int, bool] = {}
        self._usual = regex.compile(PIECES).findall
        self._has_recent = regex.compile(f"[{RECENT}]").search
        exact = PIECES.replace(r"[^\s\p{L}\p{N}]", r"[[^\s\p{L}\p{N}]||[RECENT]]")
        exact = exact.replace(r" ?\p{L}", r" ?[\p{L}--[RECENT]]").replace(r" ?\p{N}", r" ?[\p{N}--[RECENT]]")
        self._exact = regex.compile("(?V1)" + exact.replace("RECENT", RECENT)).findall
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self._known: dict[str, bytes] = {}
        lengths = [len(b) for b in self.bytes]
        self._blob = np.frombuffer(b"".join(self.bytes), np.uint8)
        self._length = np.array(lengths, np.int64)
        self._offset = np.concatenate(([0], np.cumsum(self._length)[:-1]))

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their texts are merged as one."""
        key = left << _PAIR | right
        known = self._compatible.get(key)
        if known is None:
            if len(self._compatible) > REMEMBERED:
                self._compatible.clear()
            known = self._compatible[key] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges from the last to the first; at no time may a merge across the border be due.

        A merge across the border is due when it comes before the next merge of either side (at
        equal rank, the one further left comes first).
        """
        left_until = right_until = len(self._merged)
        while True:
            across = self._merged.get(left << _PAIR | right)
            if across is not None and across < left_until and across <= right_until:
                # The pair at the border exists from now until one of its tokens is merged further.
                return False
            a, b = self._rank[left], self._rank[right]
            if a < 0 and b < 0:
                return True
            if a >= b:
                left_until, left = a, self._halves[left][1]
            else:
                right_until, right = b, self._halves[right][0]

    def _pieces(self, text: str) -> list[str]:
        # The first recent letter is U+0558.
        usual = text.isascii() or max(text) < "\u0558" or not self._has_recent(text)
        return (self._usual if usual else self._exact)(text)

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece."""
        text = piece.encode("utf-8", "replace").decode("latin-1")
        longest = self._automaton.iter_long
        end = len(text)
        failed = bytearray(end + 1)
        tokens: list[int] = []
        at = 0
        token = next(longest(text))[1]
        while at < end:
            stop = at + len(self.bytes[token])
            if not failed[stop] and (not tokens or self.compatible(tokens[-1], token)):
                tokens.append(token)
                at = stop
                if at < end:
                    token = next(longest(text, at))[1]
                continue
            token = self._shorter[token]
            while token < 0:
                failed[at] = 1
                last = tokens.pop()
                at -= len(self.bytes[last])
                token = self._shorter[last]
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """Token ids (int32) of a whole text; special tokens' strings become those tokens."""
        parts = []
        for k, part in enumerate(self._split(text) if self._split else (text,)):
            if k % 2:
                parts.append(np.int32(self.special[part]).tobytes())
                continue
            pieces = self._pieces(part)
            before = len(parts)
            try:
                parts.extend(map(self._known.__getitem__, pieces))
                continue
            except KeyError:
                pass
            if len(self._known) > REMEMBERED:
                self._known.clear()
            for piece in set(pieces).difference(self._known):
                ids = np.array(self.encode_piece(piece), np.int32).tobytes()
                self._known[piece] = ids
            del parts[before:]
            parts.extend(map(self._known.__getitem__, pieces))
        return np.frombuffer(b"".join(parts), np.int32)

    def forget(self) -> None:
        """Free the remembered pieces."""
        self._known.clear()

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that aren't UTF-8 become replacement characters."""
        length = self._length[ids]
        ends = np.cumsum(length)
        if not len(ends):
            return ""
        where = np.repeat(self._offset[ids] - ends + length, length) + np.arange(ends[-1])
        return self._blob[where].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(name: str) -> BytePairCodec:
    """One codec per Python process and vocabulary file."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return BytePairCodec(f.read())


def _shipped(docs: DataFrame, tokenizer: str) -> str:
    """Send the vocabulary file to every executor; returns the name to open it by."""
    docs.sparkSession.sparkContext.addFile(tokenizer)
    return tokenizer.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, tokenizer: str, keep_text: bool = True) -> DataFrame:
    """``docs`` with its ``text`` column encoded: adds ``token_ids`` (array of int).

    ``tokenizer`` is the path of a ``tokenizer.json``. A null or empty text has no tokens. A column
    named ``token_ids`` is replaced; all others stay, but for ``text`` if ``keep_text`` is false.
    """
    name = _shipped(docs, tokenizer)
    docs = docs.drop("token_ids")
    at = docs.columns.index("text")
    kept = [i for i in range(len(docs.columns)) if keep_text or i != at]
    schema = StructType([*(docs.schema.fields[i] for i in kept), StructField("token_ids", ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        encode = codec.encode
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [encode(t.as_py() or "") for t in part.column(at)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in kept), _lists(ids)], names=schema.fieldNames()
                )
        # The process lives on, and other jobs need the room.
        codec.forget()

    return docs.mapInArrow(run, schema)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else [], pa.int32()))


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text, and keep digests of both results instead of the tokens.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` (of the decoded text in UTF-8), both in lower-case hex.
    """
    name = _shipped(docs, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name)
        decimal = [str(i) for i in range(len(codec.bytes))].__getitem__
        for batch in batches:
            counts, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = codec.encode(text.as_py() or "")
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal, ids.tolist())).encode()).hexdigest())
                of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
