"""Resharding that moves as few bytes as possible.

The documents lie in old shards of any sizes and shall lie in new ones of equal
size.  A minimum-cost flow from the old sizes to the new capacities says how
many bytes go from where to where: staying costs nothing, moving costs by the
byte.  Each old shard is then cut, in a fixed order of its documents, into the
stretches that the flow assigns, and only shards that gain or lose documents
are written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.tables import running_totals, stored, table
from merchscope.session import run_dir

SHARDS = 8


def transfers(sizes: dict[str, int], shards: int) -> tuple[list[tuple[str, int, int]], dict[str, int]]:
    """Flows (old shard, new shard, bytes) that fill ``shards`` equal shards and move the fewest bytes.

    Each new shard takes over one old shard, the largest first; names of the
    taken-over ones are returned with their new numbers.  Only two costs
    occur, and an arc without cost is the only one between its two ends.  So
    the cheapest flow fills those arcs first and sends what is left along any
    others: no cycle could then lower the cost.
    """
    total = sum(sizes.values())
    room = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    heirs = {old: j for j, old in enumerate(sorted(sizes, key=lambda s: (-sizes[s], s))[:shards])}
    left = dict(sizes)
    flows = []
    for old, j in heirs.items():
        stay = min(left[old], room[j])
        flows.append((old, j, stay))
        left[old] -= stay
        room[j] -= stay
    j = 0
    for old in sorted(left):
        while left[old]:
            while not room[j]:
                j += 1
            moved = min(left[old], room[j])
            flows.append((old, j, moved))
            left[old] -= moved
            room[j] -= moved
    return [f for f in flows if f[2]], heirs


def text_bytes(text: Column) -> Column:
    """Size of a document: the bytes of its text and one for the separator; a null text has none."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def row_key(docs: DataFrame) -> Column:
    """A 128-bit digest of all columns of a document: only rows that are equal throughout share it."""
    text = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c.lower() != "text"]
    rest = F.to_json(F.struct(F.isnull("text").alias("none"), *others))
    return F.unhex(F.md5(F.concat(text, rest).cast("binary")))


def _assign(sizes: DataFrame, shards: int, large_first: bool) -> DataFrame:
    """Replace column ``shard`` of the documents' sizes by the shard that the flow gives each."""
    old = sizes.groupBy("shard").agg(F.sum("size"), F.count(F.lit(1))).collect()  # a row per shard
    flows, _ = transfers({r[0]: r[1] for r in old}, shards)
    ends, stretches = {}, []
    for name, j, n in flows:
        start = ends.get(name, 0)
        stretches.append((name, start, start + n, str(j)))
        ends[name] = start + n
    blocks = _blocks(sum(r[2] for r in old))
    block = _block(blocks)
    if large_first:
        block = block - F.floor(F.log2(F.col("size").cast("double")) * 4) * blocks
    placed = running_totals(sizes, ["shard"], block, [F.col("row"), F.col("doc_id")], {"ahead": F.col("size")})
    cuts = sizes.sparkSession.createDataFrame(stretches, "old string, start long, end long, new string")
    middle = F.col("ahead") + F.col("size") / 2
    # a row per flow, of which there are fewer than old and new shards together
    joined = placed.join(F.broadcast(cuts), (F.col("shard") == F.col("old")) & (middle >= F.col("start"))
                         & (middle < F.col("end")))
    return joined.select(*(F.col("new").alias(c) if c == "shard" else c for c in sizes.columns))


def _blocks(rows: int) -> int:
    """Blocks for running totals, such that blocks and the rows in each grow alike."""
    return max(16, int(rows ** 0.5))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(blocks))


def reshard(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Columns: doc_id, row (see :func:`row_key`), size, old_shard, shard and
    slot, the document's gapless place in its shard.  Null old shards count as
    one.  The driver holds a row per old shard, such as a file of the table.  A first flow cuts between documents, which leaves shards unequal
    by about a document.  A second flow over its result takes from the smallest
    documents of each shard and evens that out.
    """
    old = F.coalesce(old_shard.cast("string"), F.lit(""))
    rows = stored(docs.select("doc_id", row_key(docs).alias("row"),
                              text_bytes(F.col("text")).alias("size"), old.alias("old_shard"), old.alias("shard")),
                  "sizes")
    first = stored(_assign(rows, shards, large_first=False), "first-shards")
    even = stored(_assign(first, shards, large_first=True), "even-shards")
    placed = running_totals(even, ["shard"], _block(_blocks(rows.count())),
                            [F.col("row"), F.col("doc_id")], {"slot": F.lit(1)})
    return placed.select("doc_id", "row", "size", "old_shard", F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"))


def place_names(docs: DataFrame) -> tuple[str, str]:
    """Columns of the written files for shard and slot: with a leading underscore where the table has such names."""
    taken = {c.lower() for c in docs.columns}
    names = []
    for name in ("shard", "slot"):
        while name in taken:
            name = "_" + name
        names.append(name)
    return names[0], names[1]


def _placed_rows(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Whole documents with shard and slot.  Rows that are equal throughout are told apart by their places alone."""
    shard, slot = place_names(docs)
    one = docs.select(F.struct("*").alias("doc"), row_key(docs).alias("row")).dropDuplicates(["row"])
    return one.join(places.select("row", F.col("shard").alias("to"), F.col("slot").alias("at")), "row").select(
        "doc.*", F.col("at").alias(slot), F.col("to").alias(shard))


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> list[int]:
    """Write the shards whose documents changed to ``path``, as folders shard=0 and so on, and return their numbers.

    The files hold all columns of the documents and their slot (see
    :func:`place_names`).  A shard that holds just what one old shard held is
    not written: its old file still serves.
    """
    parts = placed.select("old_shard", "shard").distinct().collect()  # a row per flow
    sources, targets = {}, {}
    for old, new in parts:
        sources.setdefault(new, set()).add(old)
        targets.setdefault(old, set()).add(new)
    changed = sorted(n for n, olds in sources.items() if len(olds) > 1 or len(targets[next(iter(olds))]) > 1)
    places = placed.where(F.col("shard").isin(changed))
    _placed_rows(docs, places).write.partitionBy(place_names(docs)[0]).parquet(path)
    return changed


def shard_report(docs: DataFrame, old_shard: Column, shards: int = SHARDS) -> DataFrame:
    """Reshard, write the changed shards, and list every document from the file it lies in then.

    A null text counts as an empty one, repeated rows each get a place, and an
    empty table gives no rows.
    """
    placed = stored(reshard(docs, old_shard, shards), "shards")
    path = run_dir(docs.sparkSession, "sharded")
    changed = write_shards(docs, placed, path)
    shard, slot = place_names(docs)
    columns = ["doc_id", "text", F.col(shard).cast("int").alias("shard"), F.col(slot).alias("slot")]
    schema = docs.select("doc_id", "text").schema.add(slot, "long").add(shard, "integer")
    out = placed.sparkSession.read.schema(schema).parquet(path).select(columns)
    if len(changed) < shards:
        same = placed.where(~F.col("shard").isin(changed))
        out = out.union(_placed_rows(docs, same).select(columns))
    return out.select("doc_id", text_bytes(F.col("text")).alias("size"),
                      F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                      F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put the documents table, whose files are the old shards, into eight shards of equal bytes."""
    return shard_report(table(spark, folder, "documents"), F.col("_metadata.file_path"))
