"""Secrets in texts, built-in functions only.

Three kinds are known by their form: assigned passwords and tokens, access
keys, and long hexadecimal strings.  Beyond them, every long unbroken string
that could be encoded random data goes through a battery of randomness tests:
a chi-squared test that its characters are uniform over the inferred
encoding's alphabet, a runs test, a test of serial correlation, and the chance
of so few digits.  Strings
whose randomness is rejected are ordinary text; the rest is reported.  The
level of rejection is set by false-discovery control among strings of like
length, since short strings give the tests little to go by.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchscope.llm.tables import stored, table

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds by form, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
#: Strings that may be encoded random data.  Each pattern ends at the separators that only the other one's encodings
#: have, so a token in a path or after hyphens is also tested without the words before it.
ENCODED = (r"[A-Za-z0-9+/]{20,}", r"[A-Za-z0-9_-]{20,}")
#: The shortest value that counts as assigned.
SHORTEST_VALUE = 6
#: Share of random strings among the rejected ones that is accepted.
FALSE_DISCOVERIES = 0.05

_DIGITS, _LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
#: Alphabets by name, with the pattern that infers them; the first that matches a whole string holds.
ENCODINGS = {
    "hex": (_DIGITS + "abcdef", "^[0-9a-f]+$"),
    "upper_hex": (_DIGITS + "ABCDEF", "^[0-9A-F]+$"),
    "base32": (_LOWER.upper() + "234567", "^[A-Z2-7]+$"),
    "base36": (_DIGITS + _LOWER, "^[0-9a-z]+$"),
    "base62": (_LOWER.upper() + _LOWER + _DIGITS, "^[A-Za-z0-9]+$"),
    "base64": (_LOWER.upper() + _LOWER + _DIGITS + "+/", "^[A-Za-z0-9+/]+$"),
    "base64url": (_LOWER.upper() + _LOWER + _DIGITS + "-_", "^[A-Za-z0-9_-]+$"),
}
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _sums(numbers: Column, before: Column) -> Column:
    """For each number of an array, its sum with those ahead of it and ``before``."""
    start = F.struct(before.alias("sum"), F.array().cast("array<long>").alias("sums"))
    return F.aggregate(numbers, start, lambda s, n: F.struct(
        (s["sum"] + n).alias("sum"), F.concat(s["sums"], F.array(s["sum"] + n)).alias("sums")), lambda s: s["sums"])


def _running_sums(lengths: Column) -> Column:
    """Sums of an array's elements up to each one.

    Sums are taken within blocks of about the square root of the array's size
    and carried from block to block, since a list that grows by one element is
    copied at each step.
    """
    nought = F.lit(0).cast("long")

    def blocks(array: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(array))).cast("int")
        return F.transform(F.sequence(F.lit(1), F.size(array), width), lambda i: F.slice(array, i, width))

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, nought, lambda a, n: a + n))
        ahead = F.concat(F.array(nought), _sums(totals, nought))
        return F.flatten(F.filter(F.zip_with(parts, ahead, _sums), lambda part: part.isNotNull()))

    return _once(_once(lengths, blocks), joined)


def find(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """All matches of a pattern: kind, start and end in code points, and the value of ``group``.

    Splitting the text at the matches gives the stretches between them, whose
    lengths place each match.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), hits, lambda gap, hit: (
        F.char_length(gap) + F.coalesce(F.char_length(hit), F.lit(0))).cast("long"))
    found = F.arrays_zip(_running_sums(steps).alias("end"), hits.alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    # the last end is that of the text after all matches
    spans = F.transform(F.filter(found, lambda f: f["hit"].isNotNull()), lambda f: F.struct(
        F.lit(kind).alias("kind"), (f["end"] - F.char_length(f["hit"])).cast("int").alias("start"),
        f["end"].cast("int").alias("end"), f["value"].alias("value")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal variable exceeds ``z``, by a logistic fit that is right to 0.0002."""
    return 1 / (1 + F.exp(F.least(F.greatest(1.5976 * z + 0.070566 * z * z * z, F.lit(-700.0)), F.lit(700.0))))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b)


def _neighbours(numbers: Column, both: Callable[[Column, Column], Column]) -> Column:
    """``both`` of each number from the second on and the one before it."""
    rest = F.size(numbers) - 1
    return F.zip_with(F.slice(numbers, 2, rest), F.slice(numbers, 1, rest), both)


def _unevenness(value: Column, n: Column, k: Column) -> Column:
    """Chi-squared statistic of the characters' counts, as a standard normal variable."""
    squares = _total(F.transform(F.array_distinct(F.split(value, "")), lambda c: F.pow(
        n - F.char_length(F.replace(value, c, F.lit(""))), F.lit(2.0))))
    spread = 2 / (9 * (k - 1))
    return (F.cbrt((squares * k / n - n) / (k - 1)) - (1 - spread)) / F.sqrt(spread)


def _runs(code: Column, n: Column, k: Column) -> Column:
    """How far the number of changes between the alphabet's halves is from that of a random string."""
    def deviation(high: Column) -> Column:
        ones, changes = _total(high), _total(_neighbours(high, lambda a, b: F.abs(a - b)))
        pairs = 2 * ones * (n - ones)
        return F.when(pairs > 0, F.abs(changes - pairs / n) / F.sqrt(
            F.greatest(pairs * (pairs - n), F.lit(1.0)) / (n * n * (n - 1)))).otherwise(F.sqrt(n))

    return _once(F.transform(code, lambda c: (c > k / 2).cast("double")), deviation)


def _serial_correlation(code: Column, n: Column) -> Column:
    """Correlation of each character's place in the alphabet with the next one's."""
    def correlation(centred: Column) -> Column:
        variance = _total(F.transform(centred, lambda c: c * c))
        lagged = _total(_neighbours(centred, lambda a, b: a * b))
        return F.when(variance > 0, F.abs(lagged / variance) * F.sqrt(n)).otherwise(F.sqrt(n))

    centred = _once(_total(code) / n, lambda mean: F.transform(code, lambda c: c - mean))
    return _once(centred, correlation)


def _few_digits(digits: Column, n: Column, share: Column) -> Column:
    """Chance of so few digits: that of none, then of each further one from the one before, in logarithms."""
    none = F.struct((n * F.log(1 - share)).alias("log"), F.exp(n * F.log(1 - share)).alias("sum"))

    def one_more(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((n - i + 1) / i * share / (1 - share))
        return F.struct(log.alias("log"), (state["sum"] + F.exp(log)).alias("sum"))

    return F.when(digits == 0, none["sum"]).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(digits, F.lit(1))), none, one_more, lambda s: s["sum"]))


def randomness(value: Column) -> tuple[Column, Column]:
    """Inferred encoding of a string (null if none) and the chance that a random string looks as odd.

    A string without letters is no encoding.
    """
    encoding, alphabet, share = F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, (letters, pattern) in reversed(ENCODINGS.items()):
        encoding = F.when(value.rlike(pattern), name).otherwise(encoding)
        alphabet = F.when(value.rlike(pattern), letters).otherwise(alphabet)
        share = F.when(value.rlike(pattern), sum(map(str.isdigit, letters)) / len(letters)).otherwise(share)
    encoding = F.when(value.rlike("[A-Za-z]"), encoding)
    digits = F.char_length(F.regexp_replace(value, "[^0-9]", ""))
    form = F.struct(alphabet.alias("letters"), share.alias("share"), digits.alias("digits"),
                    F.char_length(value).cast("double").alias("n"), F.char_length(alphabet).cast("double").alias("k"))

    def tested(form: Column) -> Column:
        code = F.transform(F.split(value, ""), lambda c: F.instr(form["letters"], c).cast("double"))
        least = F.least(_upper_tail(_unevenness(value, form["n"], form["k"])),
                        _once(code, lambda code: F.least(2 * _upper_tail(_runs(code, form["n"], form["k"])),
                                                         2 * _upper_tail(_serial_correlation(code, form["n"])))),
                        _few_digits(form["digits"], form["n"], form["share"]))
        return F.least(4 * least, F.lit(1.0))

    return encoding, _once(form, tested)


def _rejected_below(tested: DataFrame) -> DataFrame:
    """For each length band, the chance up to which randomness is rejected (Benjamini and Hochberg's rule).

    Ranks come from a histogram of the chances, so their number does not matter.
    """
    steps = tested.groupBy("band", "step").agg(F.count(F.lit(1)).alias("n"))
    up = Window.partitionBy("band").orderBy("step")
    whole = Window.partitionBy("band")
    ranked = steps.select("band", "step", F.sum("n").over(up).alias("rank"), F.sum("n").over(whole).alias("all"))
    return (ranked.where(F.exp((F.col("step") + 1) / 20) <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
            .groupBy("band").agg(F.max("step").alias("last")))


def _apart(found: DataFrame) -> DataFrame:
    """The encoded strings that overlap no span of a known form, each once, a row per string."""
    both = F.concat(F.transform("encoded", lambda s: F.struct(s.alias("span"), F.lit(False).alias("known"))),
                    F.transform("base", lambda s: F.struct(s.alias("span"), F.lit(True).alias("known"))))
    start, end = F.col("span.start"), F.col("span.end")
    # of the known spans that start no later, the furthest end; of those that start no earlier, the nearest start
    reached = F.max(F.when(F.col("known"), end)).over(Window.partitionBy("row").orderBy(start))
    ahead = F.min(F.when(F.col("known"), start)).over(Window.partitionBy("row").orderBy(start.desc()))
    return (found.where(F.size("encoded") > 0).select("row", F.inline(both))
            .select("row", "span", "known", reached.alias("reached"), ahead.alias("ahead"))
            .where(~F.col("known") & (F.coalesce("reached", start) <= start) & (F.coalesce("ahead", end) >= end))
            .select("row", "span").distinct())


def _outermost(spans: DataFrame) -> DataFrame:
    """The spans of each row that lie inside no other one of it, as an array ``added``."""
    longer_first = Window.partitionBy("row").orderBy("span.start", F.desc("span.end"))
    around = F.max("span.end").over(longer_first.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.select("row", "span", around.alias("around")).where("around IS NULL OR around < span.end")
            .groupBy("row").agg(F.collect_list("span").alias("added")))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of each document: arrays ``base`` (known forms) and ``added`` (random strings) of spans.

    A span has kind, start, end (code points, end exclusive) and value.  Added
    spans do not overlap base ones, and none lies inside another.  A null text is empty.  Each row is scanned
    by itself, also if it repeats another.  A long text with many spans takes time nearly in proportion to them.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(find(text, ASSIGN, "assign", 2), lambda s: F.char_length(s["value"]) >= SHORTEST_VALUE)
    base = F.concat(assigned, find(text, ACCESS, "access"), find(text, HEX, "hex"))
    encoded = F.concat(*(find(text, pattern, "random") for pattern in ENCODED))
    found = stored(docs.select("doc_id", base.alias("base"), encoded.alias("encoded"),
                               F.monotonically_increasing_id().alias("row")), "secrets")
    encoding, chance = randomness(F.col("span.value"))
    tested = stored(_apart(found)
                    .select("row", "span", encoding.alias("encoding"), chance.alias("chance"))
                    .where("encoding IS NOT NULL")
                    .select("row", "span", F.floor(F.log2(F.char_length("span.value").cast("double")) * 2).alias("band"),
                            F.floor(F.log(F.greatest("chance", F.lit(1e-30))) * 20).alias("step")), "random-strings")
    kept = tested.join(_rejected_below(tested), "band", "left").where("last IS NULL OR step > last")
    return found.join(_outermost(kept), "row", "left").select(
        "doc_id", "base", F.coalesce("added", F.array().cast(_SPANS)).alias("added"))


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end by start and then kind, joined by commas."""
    order = F.create_map(*(F.lit(x) for i, k in enumerate((*KINDS, "random")) for x in (k, i)))
    keyed = F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["kind"], s["end"]))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the documents table: counts by kind, a digest of the known forms, and all spans."""
    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(table(spark, folder, "documents")).select(
        "doc_id", *map(number, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "added")).alias("spans"))
