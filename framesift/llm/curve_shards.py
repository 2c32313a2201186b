"""Shards along a Hilbert curve through metadata, so that readers skip files by several columns at once.

Each dimension is cut at its quantiles into 64 levels; a document's levels are a cell of a cube, and the Hilbert
curve visits neighbouring cells one after another.  Shards are runs of documents along the
curve, with counts at most one apart, so each covers a narrow range of every dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framesift.llm.saved import saved
from framesift.operators.running import running_totals

BITS = 6


def curve_tables(n: int) -> tuple[list[int], list[int], list[int]]:
    """For each place of a sub-cube on the curve: its corner's inverse Gray code, entry corner and direction."""
    gray = [i ^ (i >> 1) for i in range(1 << n)]
    ones = lambda i: (~i & (i + 1)).bit_length() - 1  # how many ones i ends with
    entry = [0] + [gray[2 * ((i - 1) // 2)] for i in range(1, 1 << n)]
    direction = [0] + [ones(i if i % 2 else i - 1) % n for i in range(1, 1 << n)]
    return [gray.index(i) for i in range(1 << n)], entry, direction


def hilbert_index(levels: list[str], bits: int = BITS) -> Column:
    """Place on the Hilbert curve of the cell with these levels (integer columns from 0 to 2**bits - 1)."""
    n, (place, entry, direction) = len(levels), curve_tables(len(levels))
    mask, turn = (1 << n) - 1, f"((s.d + 1) % {n})"
    table = lambda values, i: f"element_at(array({', '.join(map(str, values))}), {i} + 1)"
    corner = " | ".join(f"shiftleft(shiftright({c}, i) & 1, {j})" for j, c in enumerate(levels))
    rotated = f"((shiftright(({corner}) ^ s.e, {turn}) | shiftleft(({corner}) ^ s.e, {n} - {turn})) & {mask})"
    came_in = table(entry, "w")
    return F.expr(f"""aggregate(sequence({bits - 1}, 0, -1), struct(0 as e, 0 as d, 0L as h), (s, i) ->
        element_at(transform(array({table(place, rotated)}), w -> struct(
            s.e ^ ((shiftleft({came_in}, {turn}) | shiftright({came_in}, {n} - {turn})) & {mask}) as e,
            (s.d + {table(direction, "w")} + 1) % {n} as d,
            shiftleft(s.h, {n}) | w as h)), 1), s -> s.h)""")


def sortable(df: DataFrame, column: str) -> Column:
    """The column's whole strings, or its values as numbers.  Null sorts first, and so does NaN."""
    if dict(df.dtypes)[column] == "string":
        return F.coalesce(column, F.lit(""))
    return F.coalesce(F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double")), F.lit(float("-inf")))


def string_quantiles(df: DataFrame, column: str, parts: int) -> list[str]:
    """Values at which the sorted rows pass another ``parts``-th of their number, from counts of all distinct values."""
    values = df.groupBy(column).agg(F.count("*").alias("rows")).withColumn("all", F.lit(0))
    totals = saved(running_totals(values, ["all"], [F.col(column).asc()], {"upto": F.col("rows")}), "value-ranks")
    total = totals.agg(F.max("upto")).first()[0] or 1
    passed = f"upto * {parts} div {total} > (upto - rows) * {parts} div {total}"
    return [r[0] for r in totals.where(passed).select(column).collect()]


def bounds_below(column: str, bounds: list, kind: str) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, bounds)).cast(f"array<{kind}>"), lambda b: b < F.col(column)))


def curve_order(df: DataFrame, dimensions: list[str], bits: int = BITS) -> DataFrame:
    """Append ``curve``, each row's place on the Hilbert curve through the quantile levels of the dimensions."""
    keys = [f"key {i}" for i in range(len(dimensions))]
    levels = [f"level {i}" for i in range(len(dimensions))]
    df = df.withColumns({k: sortable(df, c) for k, c in zip(keys, dimensions)})
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    kinds = dict(df.dtypes)
    numbers = [k for k in keys if kinds[k] == "double"]
    found = df.agg(F.count("*"), *(F.percentile_approx(k, cuts, 2000).alias(k) for k in numbers)).first().asDict()
    found |= {k: string_quantiles(df, k, 1 << bits) for k in keys if k not in numbers}
    for k, level in zip(keys, levels):
        df = df.withColumn(level, bounds_below(k, sorted(set(found[k] or [])), kinds[k]))
    return df.withColumn("curve", hilbert_index([f"`{x}`" for x in levels], bits)).drop(*keys, *levels)


def number_in_order(df: DataFrame, order: list[str]) -> DataFrame:
    """Append ``position``, the row's number from 0 in the order of the columns, and ``total``, the number of rows.

    Rows are dealt out by ranges of the whole order, so a value that a third of the rows share is
    spread as well; only the partitions' row counts are added up in one place.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    placed = saved(placed.withColumns({"part": F.shiftright("id", 33), "id": F.col("id").bitwiseAND(F.lit((1 << 33) - 1))}), "ordered")
    parts = placed.groupBy("part").agg(F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.sum("rows").over(Window.partitionBy()).alias("total"))
    return placed.join(F.broadcast(parts), "part").withColumn("position", F.col("before") + F.col("id")).drop("part", "id", "before")


def shard_documents(docs: DataFrame, shards: int = 40, dimensions: tuple[str, ...] = ("source", "lang", "size"),
                    whole: bool = False) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` of every document.

    Shards hold numbers of rows that are at most one apart (law ``rows``); ``slot`` counts from 0 in each along the curve.
    ``size`` is the text's UTF-8 bytes plus 16; a null text has none and the checksum of no bytes.
    Equal cells are ordered by a hash of doc_id and text; identical rows stand side by side.
    A new shard would move rows between all others, so ``grown_shard`` is null.
    With ``whole``, the rows carry their document along, as struct ``document``.
    """
    carried = ["document"] if whole else []
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*(F.struct(*docs.columns).alias(c) for c in carried), "doc_id", *(c for c in ("source", "lang") if c in dimensions), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32")).withColumns({"tie": F.xxhash64("doc_id", "text_crc32"), "row": F.monotonically_increasing_id()})
    placed = number_in_order(curve_order(rows, list(dimensions)).select("doc_id", "size", "text_crc32", "curve", "tie", "row", *carried),
                             ["curve", "tie", "doc_id", "text_crc32", "row"])
    # The first (total % shards) shards hold one row more.
    return placed.withColumns({"least": F.expr(f"total div {shards}"), "longer": F.expr(f"total % {shards}")}).withColumn(
        "shard", F.expr("if(position < longer * (least + 1), position div (least + 1), longer + (position - longer * (least + 1)) div greatest(least, 1))")
    ).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
             (F.col("position") - F.col("shard") * F.col("least") - F.least("shard", "longer")).alias("slot"),
             F.lit(None).cast("int").alias("grown_shard"), *carried)


def write_shards(docs: DataFrame, path: str, shards: int = 40) -> None:
    """Write the documents as folders ``shard=<n>``, each in the order of the curve; a column ``shard`` of their own is left out."""
    placed = shard_documents(docs, shards, whole=True).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    kept = [F.col(f"document.`{c}`") for c in docs.columns if c.lower() != "shard"]
    placed.select(*kept, "shard").write.partitionBy("shard").parquet(path)
