"""Judges the addresses of web pages by rules and by a list of unwanted hosts, built-in functions only.

Rules allow or block a host with its subdomains, or a path below it; the
longest one that fits decides.  Where none fits, the list of hosts does.

The list is turned into a cascade of Bloom filters.  The first encodes the
listed hosts.  All other hosts of the corpus are known, so those that it takes
for listed can be found and encoded in a second filter, the listed hosts that
this one holds by mistake in a third, and so on until a filter makes no mistake.
A host is listed if the first filter that does not hold it is one of those that
encode unlisted ones.  For every host of the corpus that answer is exact, and it
costs some bits for each listed host instead of a join over all pages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.exact_dedup import normalised
from merchscope.llm.tables import stored, table

#: Rules as (verdict, host, path).
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
#: A host is unwanted if one of these words is in its name, between dots and hyphens.
UNWANTED = ("adult", "ads", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "spam", "xxx")
#: Filters of up to this size are sent to every task; a longer list of hosts is joined instead.
LARGEST_BYTES = 64 << 20

_LONG = "bigint"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or number sign, with A-Z lower-cased."""
    return normalised(F.regexp_extract(url, "://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or number sign."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Verdict and text of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(found)
    return found


def hosts_below(hosts: DataFrame, domains: DataFrame) -> DataFrame:
    """Those of ``hosts`` (column host) that are one of ``domains`` (column domain) or a subdomain of one."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))
    return (hosts.select("host", F.explode(parents).alias("domain")).join(domains, "domain", "left_semi")
            .select("host").distinct())


class HostCascade:
    """Exact membership of the hosts of a corpus in a list, by alternating Bloom filters.

    ``hosts`` has one row per host: host and listed (boolean).  ``share`` is
    how many of the other hosts a filter may take for its own.
    """

    def __init__(self, hosts: DataFrame, share: float = 0.05, largest_bytes: int = LARGEST_BYTES):
        self.filters: list[tuple[DataFrame, int, int]] = []
        self.bytes = 0
        self.complete = False
        inside = hosts.where("listed").select("host")
        outside = hosts.where(~F.col("listed")).select("host")
        hashes = max(1, round(-math.log2(share)))
        while count := inside.count():
            words = math.ceil(count * hashes / math.log(2) / 64)
            self.bytes += words * 8
            if self.bytes > largest_bytes:
                return
            level = len(self.filters)
            self.filters.append((self._filter(inside, level, words, hashes), words, hashes))
            mistaken = stored(outside.where(self._holds(F.col("host"), level)), "url-filter-hosts")
            inside, outside = mistaken, inside
        self.complete = True

    @staticmethod
    def _places(host: Column, level: int, words: int, hashes: int) -> list[Column]:
        """The bits of a host in the filter of a level, each level with hash functions of its own."""
        mixed = F.xxhash64(F.lit(level), host)
        first, step = mixed.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(mixed, 32).bitwiseOR(F.lit(1).cast(_LONG))
        return [F.pmod(first + step * F.lit(i).cast(_LONG), F.lit(words * 64).cast(_LONG)) for i in range(hashes)]

    def _filter(self, inside: DataFrame, level: int, words: int, hashes: int) -> DataFrame:
        """One row with the filter's bits, 64 in a number."""
        place = F.explode(F.array(*self._places(F.col("host"), level, words, hashes))).alias("place")
        bit = F.call_function("shiftleft", F.lit(1).cast(_LONG), F.pmod("place", F.lit(64)).cast("int"))
        used = inside.select(place).select(F.shiftright("place", 6).alias("word"), bit.alias("bits"))
        unused = inside.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast(_LONG).alias("bits"))
        all_words = used.unionByName(unused).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        in_order = F.array_sort(F.collect_list(F.struct("word", "bits")))  # of a bounded number of words
        return stored(all_words.agg(in_order.getField("bits").alias("bits")), "url-filter")

    def _holds(self, host: Column, level: int) -> Column:
        bits, words, hashes = self.filters[level]
        bits = bits.scalar()
        held = F.lit(True)
        for place in self._places(host, level, words, hashes):
            word = F.get(bits, F.shiftright(place, 6).cast("int"))
            held = held & (F.call_function("shiftright", word, F.pmod(place, F.lit(64)).cast("int"))
                           .bitwiseAND(F.lit(1).cast(_LONG)) == 1)
        return held

    def contains(self, host: Column) -> Column:
        """Whether a host of the corpus is listed."""
        answer = F.lit(len(self.filters) % 2 == 1)  # held by all filters
        for level in reversed(range(len(self.filters))):
            answer = F.when(self._holds(host, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_pages(pages: DataFrame, listed: DataFrame, rules=RULES, page_id: str = "page_id", url: str = "url",
                largest_bytes: int = LARGEST_BYTES) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule (null if none fits) and verdict (allow or block).

    ``listed`` holds unwanted hosts of the corpus in column ``host``; names that
    no page has are of no effect.  A missing address, or one without ``://``,
    has an empty host and path, fits no rule and is allowed.  Each row is judged
    by itself, so repeated ones are too, and an empty table gives no rows.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                         path_of(F.col(url)).alias("path"))
    known = parts.select("host").where("host != ''").distinct()
    marks = listed.select("host").distinct().withColumn("listed", F.lit(True))
    hosts = stored(known.join(marks, "host", "left").select("host", F.coalesce("listed", F.lit(False)).alias("listed")),
                   "hosts")
    cascade = HostCascade(hosts, largest_bytes=largest_bytes)
    if cascade.complete:
        marked = parts.withColumn("listed", (F.col("host") != "") & cascade.contains(F.col("host")))
    else:
        marked = parts.join(hosts.where("listed"), "host", "left")
    decided = marked.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    other = F.when(F.col("listed"), F.lit("block")).otherwise(F.lit("allow"))
    return decided.select("page_id", "host", "path", F.col("fits.rule").alias("rule"),
                          F.coalesce("fits.verdict", other).alias("verdict"))


def unwanted_hosts(pages: DataFrame, words=UNWANTED, url: str = "url") -> DataFrame:
    """Hosts of the pages with one of ``words`` in their name."""
    hosts = pages.select(host_of(F.col(url)).alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*(F.lit(w) for w in words))))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the pages table; hosts with unwanted words in their name are listed."""
    pages = table(spark, folder, "pages")
    return judge_pages(pages, unwanted_hosts(pages))
