"""Where a text may repeat, found without comparing every position with every other.

Equal windows of a fixed length hold the same *anchor*: of all shorter grams in
the window, the one with the least name.  Neighbouring windows mostly share it,
so the windows of a text fall into runs with one anchor each, a few dozen
windows long.  A window can only repeat where its anchor occurs elsewhere too,
hence runs with an anchor of their own need no further look.  Nothing that
repeats is missed, whatever its place or frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchscope.llm.fingerprints import Spans
from merchscope.llm.tables import stored

#: Identifies a text in all steps: different texts can share a doc_id in a merged corpus.
KEY = "struct<id: long, text: long>"
RUNS = f"doc_id {KEY}, start long, count long, anchor long, context long"

_PLACE = np.uint64(0xFFFFFFFF)


def runs(names: np.ndarray, grams: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut the windows that begin at the sorted places ``starts`` into runs with one anchor.

    ``grams`` names the gram that starts at each item and may be an anchor.
    Returns each run's first window, its number of windows, the anchor's name,
    and the name of all that its windows cover (the context).
    """
    none = np.zeros(0, np.int64)
    if not len(starts):
        return none, none, none, none
    gram = len(names) - len(grams) + 1
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    n, span = 1, window - gram + 1
    while 2 * n <= span:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    if n < span:
        least = np.minimum(least[: len(least) - (span - n)], least[span - n:])
    place = (least[starts] & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)))
    start, count = starts[new], np.diff(new, append=len(starts))
    context = Spans(names).names(start, start + count - 1 + window)
    return start, count, grams[place[new]].view(np.int64), context.view(np.int64)


def told_apart(docs: DataFrame) -> DataFrame:
    """The texts of ``docs``, with the hash of the text joined to its doc_id."""
    own = F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("text"))
    return docs.select(own.alias("doc_id"), "text")


def all_windows(first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """Places of all windows that lie within one text, for texts that hold the items [first, last)."""
    return expand(first, np.maximum(last - first - window + 1, 0))


def expand(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.arange(count.sum()) + np.repeat(start - np.cumsum(count) + count, count)


def listed_windows(open_lists: pa.Array, first: np.ndarray) -> np.ndarray:
    """Places of the windows in each text's list of (start, count), for texts that begin at ``first``."""
    start, count = (open_lists.flatten().field(i).to_numpy() for i in range(2))
    text = np.repeat(np.arange(len(first)), np.diff(open_lists.offsets.to_numpy()))
    return np.sort(expand(first[text] + start, count))


def repeated(texts: DataFrame, find: Callable, grams: Sequence[int], window: int,
             left: DataFrame | None = None) -> DataFrame:
    """Ranges (doc_id, start, end) covered by windows that also start earlier in the corpus.

    ``texts`` and the ranges have the doc_id of :func:`told_apart`.

    One round for each length in ``grams``, the last of which is the window
    itself.  ``find(batches, gram)`` yields runs from batches of doc_id, text
    and, except for a first round over all windows, the list ``open`` of windows
    still in question.  ``left`` holds these lists if some windows are known to
    be unique from the start.  Each round drops unique windows, settles runs
    that repeat as a whole and hands the others on.
    """
    settled = []
    for gram in grams:
        source = texts if left is None else texts.join(left, "doc_id")
        found = source.mapInArrow(lambda batches, gram=gram: find(batches, gram), RUNS)
        survivors = stored(shared_runs(found), f"runs-{gram}")
        earliest = stored(contexts(survivors), f"contexts-{gram}")
        settled.append(repeated_runs(survivors, earliest))
        left = open_runs(earliest).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("open"))
    ranges = reduce(DataFrame.union, settled)
    return stored(ranges.select("doc_id", "start", (F.col("start") + F.col("count") + (window - 1)).alias("end")),
                  "repeats")


def shared_runs(found: DataFrame) -> DataFrame:
    """The runs whose anchor occurs more than once in the corpus."""
    shared = found.groupBy("anchor").count().where("count > 1").select("anchor")
    return found.join(shared, "anchor", "left_semi")


def contexts(found: DataFrame) -> DataFrame:
    """The earliest run of each anchor and context, in column ``first``."""
    return found.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "start", "count")).alias("first"))


def repeated_runs(found: DataFrame, earliest: DataFrame) -> DataFrame:
    """Runs whose whole context occurs earlier, so that each of their windows does."""
    same = F.struct("doc_id", "start").eqNullSafe(F.struct("first.doc_id", "first.start"))
    return found.join(earliest, ["anchor", "context"]).where(~same).select("doc_id", "start", "count")


def open_runs(earliest: DataFrame) -> DataFrame:
    """Earliest runs whose anchor also has other contexts: some of their windows may occur earlier."""
    several = earliest.groupBy("anchor").count().where("count > 1").select("anchor")
    return earliest.join(several, "anchor", "left_semi").select("first.*")
