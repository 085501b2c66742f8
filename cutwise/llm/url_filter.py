"""URL filtering by rules and by exact membership in a host list, without joins.

The host list becomes a cascade of Bloom filters. The first level holds the
listed hosts; the second holds the corpus's other hosts that the first lets
through by mistake; the third the listed hosts that the second lets through,
and so on until no mistake is left. As the levels are built over every host of
the corpus, the answer is exact for all of them, at a few bits per listed host.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutwise.session import new_work_dir

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_BITS = 32_768  # bits in one bitmap of Spark's bitmap functions
HASHES = 3


@dataclass(frozen=True)
class Rule:
    """Applies to a host with its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...], value: str) -> Column:
    """``value`` (an attribute name) of the longest rule that fits, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(getattr(rule, value))).otherwise(found)
    return found


def positions(key: Column, level: int, n_bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(n_bits)) for i in range(HASHES)]


def may_contain(bits: bytes, key: Column, level: int) -> Column:
    """Whether all of the key's bits are set."""
    answer = F.lit(True)
    for at in positions(key, level, len(bits) * 8):
        byte = F.substring(F.lit(bits), (F.floor(at / 8) + 1).cast("int"), F.lit(1))
        answer = answer & (F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (at % 8).cast("int")) == 1)
    return answer


def bloom_bits(keys: DataFrame, level: int, n_keys: int) -> bytes:
    """A Bloom filter of the column ``key``, with 10 to 20 bits a key."""
    n_bits = PIECE_BITS
    while n_bits < 10 * n_keys:
        n_bits *= 2
    pieces = (
        keys.select(F.explode(F.array(*positions(F.col("key"), level, n_bits))).alias("at"))
        .groupBy(F.floor(F.col("at") / PIECE_BITS).alias("piece"))
        .agg(F.bitmap_construct_agg(F.col("at") % PIECE_BITS).alias("bits"))
    )
    found = {row["piece"]: bytes(row["bits"]) for row in pieces.collect()}
    return b"".join(found.get(i, bytes(PIECE_BITS // 8)) for i in range(n_bits // PIECE_BITS))


def build_cascade(listed: DataFrame, universe: DataFrame, max_listed: int = 2_000_000) -> tuple[bytes, ...]:
    """Levels that tell the ``listed`` keys from all others of the ``universe``, both with a column ``key``.

    The filter is part of the query's plan, so its size must be bounded: more than
    ``max_listed`` keys are refused (``judge_pages`` splits longer lists). Null keys are never listed.
    """
    inside = listed.where("key is not null").distinct()
    outside = universe.where("key is not null").distinct().join(inside, "key", "left_anti")
    levels: list[bytes] = []
    while (n := inside.count()) > 0:
        if n > max_listed:
            raise ValueError(f"{n} keys at level {len(levels)}; the filter is built for at most {max_listed}")
        bits = bloom_bits(inside, len(levels), n)
        inside, outside = outside.where(may_contain(bits, F.col("key"), len(levels))), inside
        levels.append(bits)
    return tuple(levels)


def is_listed(key: Column, levels: tuple[bytes, ...]) -> Column:
    """Exact membership for the keys of the universe; the first level that refuses a key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(range(len(levels))):
        answer = F.when(~may_contain(levels[level], key, level), F.lit(level % 2 == 1)).otherwise(answer)
    return F.coalesce(answer, F.lit(False))


def campaign_hosts(pages: DataFrame, least_share: float = 0.2) -> DataFrame:
    """Hosts (column ``key``) whose pages are reached through campaign links unusually often."""
    campaign = F.col("url").rlike(r"[?&]utm_[a-z]+=").cast("int")
    return (
        pages.select(host_of(F.col("url")).alias("key"), campaign.alias("campaign")).where("key <> ''")
        .groupBy("key").agg(F.avg("campaign").alias("share"))
        .where(F.col("share") > least_share).select("key")
    )


def judge_urls(pages: DataFrame, levels: tuple[bytes, ...], rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (``allow`` or ``block``).

    The longest fitting rule decides; without one, listed hosts are blocked. URLs that
    are null or lack ``://`` have an empty host and path and are allowed. Repeated rows
    give repeated results; other columns of ``pages`` are ignored.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    return parts.select(
        "page_id", "host", "path",
        fitting_rule(host, path, rules, "text").alias("rule"),
        F.coalesce(
            fitting_rule(host, path, rules, "verdict"),
            F.when((host != "") & is_listed(host, levels), F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))


def judge_pages(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES, max_listed: int = 2_000_000) -> DataFrame:
    """``judge_urls`` with a host list (column ``key``) of any length.

    A filter must fit into a query's plan. Beyond half of ``max_listed`` hosts, pages and list are therefore
    dealt into groups by host, and each group is judged by a cascade of its own.
    """
    spark = pages.sparkSession
    hosts = pages.select("page_id", "url", host_of(F.col("url")).alias("key"))
    n_groups = 2 * listed.distinct().count() // max_listed + 1
    if n_groups == 1:
        return judge_urls(pages, build_cascade(listed, hosts.where("key <> ''").select("key"), max_listed), rules)
    folder = new_work_dir(spark, "url-filter")
    group = F.pmod(F.xxhash64(F.lit("group"), F.col("key")), F.lit(n_groups)).cast("int").alias("group")

    def deal(rows: DataFrame, name: str) -> DataFrame:
        dealt = rows.select("*", group)
        dealt.hint("rebalance", F.col("group")).write.partitionBy("group").parquet(f"{folder}/{name}")
        return spark.read.schema(dealt.schema).parquet(f"{folder}/{name}")

    dealt, dealt_list = deal(hosts, "pages"), deal(listed.select("key"), "listed")
    for i in range(n_groups):
        own = dealt.where(F.col("group") == i)
        levels = build_cascade(dealt_list.where(F.col("group") == i).select("key"), own.where("key <> ''").select("key"), max_listed)
        judge_urls(own, levels, rules).write.mode("append").parquet(f"{folder}/verdicts")
    return spark.read.parquet(f"{folder}/verdicts")
