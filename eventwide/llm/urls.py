"""Allow or block pages by URL rules, and by a Bloom filter cascade over hosts where no rule fits.

The cascade stores a set of listed keys so that a look-up needs no join. Its first filter holds the
listed keys. Among all other keys of the corpus, those that it takes for listed go into a second
filter, the listed ones which that takes for its own into a third, and so on until none is left. The
first filter that lacks a key tells the answer: every key of the corpus gets the right one. Only
DataFrame operations are used; a filter is a table of bit blocks, and a key's bits lie in one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventwide.llm.staging import written

# Host (with all subdomains) and path prefix, with the verdict.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BITS_PER_KEY, PROBES = 10, 4
BLOCK_BITS = 32_768
# Filters up to this size are part of the expression; larger ones are joined by block number.
LITERAL_BYTES = 16_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for of_host, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of_host) | host.endswith("." + of_host)) & path.startswith(prefix)
        name = F.when(fits, of_host + prefix).otherwise(name)
        verdict = F.when(fits, says).otherwise(verdict)
    return name, verdict


def _block(key: str, level: int, blocks: int) -> Column:
    return F.expr(f"cast(pmod(xxhash64(`{key}`, {level}), {blocks}) as int)")


def _bits(key: str, level: int) -> list[Column]:
    """The key's places in its block: 15 bits of a second hash for each."""
    return [F.expr(f"shiftrightunsigned(xxhash64({level}, `{key}`), {15 * i}) & {BLOCK_BITS - 1}") for i in range(PROBES)]


def _build(keys: DataFrame, level: int) -> tuple[int, DataFrame]:
    """The number of blocks, and those that hold bits as ``(block, bits)``."""
    blocks = -(-keys.count() * BITS_PER_KEY // BLOCK_BITS)
    places = keys.select(_block("key", level, blocks).alias("block"), F.explode(F.array(*_bits("key", level))).alias("bit"))
    return blocks, places.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))


def _is_set(bits: Column, at: Column, bit: Column) -> Column:
    """Whether a bit is set in the block that starts at byte ``at``."""
    byte = F.ascii(F.decode(F.substring(bits, (at + F.shiftright(bit, 3) + 1).cast("int"), F.lit(1)), "ISO-8859-1"))
    return F.call_function("shiftright", byte, (bit % 8).cast("int")).bitwiseAND(F.lit(1)) == 1


class BloomCascade:
    """Exact membership for every key of a known universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame, literal_bytes: int = LITERAL_BYTES):
        """``listed`` and ``universe`` have one column of text, ``key``; null keys are left out."""
        listed = written(listed.where("key is not null").distinct(), "listed_keys")
        others = universe.where("key is not null").distinct().join(listed, "key", "left_anti")
        held, tested = listed, written(others, "other_keys")
        self.levels: list[tuple[int, bytes | DataFrame]] = []
        while not held.isEmpty():
            level = len(self.levels)
            blocks, table = _build(held, level)
            table = written(table, "filter")
            if blocks * BLOCK_BITS // 8 <= literal_bytes:
                filled = {r.block: bytes(r.bits) for r in table.collect()}
                empty = bytes(BLOCK_BITS // 8)
                self.levels.append((blocks, b"".join(filled.get(b, empty) for b in range(blocks))))
            else:
                self.levels.append((blocks, table))
            passed = self._passes(tested, "key", level).where("passes").select("key")
            held, tested = written(passed, "false_positives"), held

    def _passes(self, df: DataFrame, key: str, level: int) -> DataFrame:
        """``df`` with the column ``passes``: whether the filter of one level has the key."""
        blocks, held = self.levels[level]
        block = _block(key, level, blocks)
        if isinstance(held, bytes):
            bits, at = F.lit(held), block * (BLOCK_BITS // 8)
        else:
            df = df.withColumn("block", block).join(held, "block", "left")
            bits, at = F.col("bits"), F.lit(0)
        test = F.lit(True)
        for bit in _bits(key, level):
            test = test & _is_set(bits, at, bit)
        return df.withColumn("passes", F.coalesce(test, F.lit(False))).drop("block", "bits")

    def mark(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """``df`` with the boolean column ``name``: whether the key is listed (false for null)."""
        df = df.withColumn(name, F.lit(None).cast("boolean"))
        for level in range(len(self.levels)):
            df = self._passes(df, key, level).withColumn(
                name, F.when(F.col(name).isNull() & ~F.col("passes"), F.lit(level % 2 == 1)).otherwise(F.col(name))
            )
        # A key that passes all filters belongs to the last one.
        known = F.col(key).isNotNull() & F.lit(len(self.levels) % 2 == 1)
        return df.drop("passes").withColumn(name, F.coalesce(name, known))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """A verdict for every row of ``pages(page_id, url)``: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    The longest fitting rule decides. Where none fits, a page is blocked if its host is listed, that
    is, if a rule blocks any other page of it. A null or odd url has an empty host, which is allowed.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    name, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parts.select("page_id", "host", "path", name.alias("rule"), verdict.alias("ruled"))
    hosts = ruled.where("host <> ''").select(F.col("host").alias("key"), "ruled")
    cascade = BloomCascade(hosts.where("ruled = 'block'").select("key"), hosts.select("key"))
    return cascade.mark(ruled, "host", "listed").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(F.col("listed") & (F.col("host") != ""), "block").otherwise("allow")).alias("verdict"),
    )
