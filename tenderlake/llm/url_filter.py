"""URL filter: rules for hosts and paths, then a list of blocked addresses behind a blocked Bloom filter.

A rule names a host and the start of a path; it fits that host and its subdomains, and the longest
fitting rule decides. Addresses that no rule fits are looked up in the list. The list becomes a Bloom
filter of 512-bit blocks: one hash picks the block, a second one sets a bit in each of its eight words,
so a look-up touches one row of a small table. Only possible hits go on to the exact hash join with the
listed addresses, which removes the false positives; all other rows never leave their task.

Everything is built-in column functions. The filter grows with the list (``BITS_PER_URL``) and is joined,
not forced into a broadcast. Rows: null addresses and those without ``://`` have empty host and path and
are allowed; repeated pages are each judged; an empty list or no rules decide nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_URL = 16
BLOCK_WORDS = 8
#: Query parameters that name a visit, not a page.
TRACKING = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid|mc_[a-z]+|sessionid|sid)(=|$)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(part(url, 1), UPPER, LOWER)


def canonical(url: Column) -> Column:
    """One spelling per page: no scheme, ``www.``, default port, closing slash, fragment or tracking; parameters sorted."""
    host = F.regexp_replace(host_of(url), r"^www\.|:(80|443)?$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(url, 3), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, F.regexp_replace(part(url, 2), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def block_of(url: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(url), F.lit(n_blocks))


def bits_of(url: Column) -> list[Column]:
    """A mask for each word of the block."""
    h = F.xxhash64(url, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int")) for k in range(BLOCK_WORDS)]


def bloom_blocks(listed: DataFrame, n_blocks: int) -> DataFrame:
    """The filter: a row per block that has bits, from partial ORs of its addresses (column ``canonical``)."""
    url = F.col("canonical")
    masks = [m.alias(f"w{k}") for k, m in enumerate(bits_of(url))]
    return listed.select(block_of(url, n_blocks).alias("block"), *masks).groupBy("block").agg(*(F.bit_or(f"w{k}").alias(f"w{k}") for k in range(BLOCK_WORDS)))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by ``rules`` and the blocked addresses ``listed`` (url)."""
    url, host, path = F.col("url"), F.col("host"), F.col("path")
    blocked = listed.select(canonical(F.col("url").cast("string")).alias("canonical")).filter("canonical != ''").distinct()
    n_blocks = blocked.count() * BITS_PER_URL // (64 * BLOCK_WORDS) + 1

    fitting = [F.when(r.fits(host, path), F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.verdict).alias("verdict"), F.lit(r.host + r.path).alias("rule"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,verdict:string,rule:string>")
    judged = (pages.select("page_id", url.cast("string").alias("url"))
              .select("page_id", host_of(url).alias("host"), part(url, 2).alias("path"), canonical(url).alias("canonical"))
              .withColumn("best", F.greatest(none, none, *fitting)))
    hit = F.lit(True)
    for k, mask in enumerate(bits_of(F.col("canonical"))):
        hit = hit & (F.col(f"w{k}").bitwiseAND(mask) == mask)
    tested = (judged.withColumn("block", F.when(F.col("best").isNull(), block_of(F.col("canonical"), n_blocks)))
              .join(bloom_blocks(blocked, n_blocks), "block", "left").withColumn("possible", F.coalesce(hit, F.lit(False))))
    exact = tested.filter("possible").join(blocked.withColumn("listed", F.lit(True)), "canonical", "left")
    columns = ["page_id", "host", "path", "best", "listed"]
    both = tested.filter("not possible").withColumn("listed", F.lit(False)).select(columns).union(exact.select(columns))
    by_list = F.when(F.coalesce("listed", F.lit(False)), "block").otherwise("allow")
    return both.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", by_list).alias("verdict"))
