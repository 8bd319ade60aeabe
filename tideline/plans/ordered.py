"""Order-dependent computations per key that stay parallel when one key is hot.

A plain ``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to
one task. When one sensor holds a third of all readings that task holds a third
of the table. The plans here cut the order column into *chunks* of bounded
size, so the unit of work is ``(key, chunk)``:

1. inside each ``(key, chunk)`` an ordinary window computes the local result;
2. a small summary per ``(key, chunk)`` (totals, first and last rows) is folded
   over the chunks of a key, in chunk order, to give what earlier (or later)
   chunks contribute;
3. the summary is joined back on ``(key, chunk)`` and combined with the local
   result.

The summary has one row per non-empty ``(key, chunk)``, so the hot key's fold
sees only as many rows as it has chunks. When the whole input fits in one chunk
the summary and join are skipped and the plan is a plain window.

Several chunks are dealt out over a number of tasks that follows from the
table's row count, so a task sorts about as many rows of a large table as of a
small one. Left to adaptive execution, tasks would grow with the table up to a
size in compressed bytes, which says little about the memory that rows take.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

#: Default number of rows per chunk: a chunk of the hottest key must fit one task.
DEFAULT_CHUNK_ROWS = 1 << 20


#: Rows that one task sorts, about; a hot key's chunk comes on top.
TASK_ROWS = 1 << 17

#: Fewest tasks for a table of several chunks.
MIN_TASKS = 8

#: Hash values that tell the keys in a chunk apart.
KEY_HASHES = 1 << 40

#: Quantiles that chunks are cut at; where more chunks are needed, each span between them is cut evenly.
MAX_CUTS = 64


@dataclass(frozen=True)
class Chunking:
    """Maps a numeric order column onto contiguous chunk numbers.

    ``starts`` holds the lowest value of each span, ascending, and ``parts``
    chunks of width ``widths[i]`` share span i. Without ``starts`` there is
    one chunk. Several chunks are dealt out over ``tasks`` tasks.
    """

    column: str
    starts: tuple[int, ...] = (0,)
    widths: tuple[int, ...] = (1,)
    parts: int = 1
    tasks: int = MIN_TASKS

    def expr(self) -> Column:
        return self.at(F.col(self.column))

    def at(self, value: Column) -> Column:
        """The chunk that holds ``value``; values outside the planned range go to the nearest chunk."""

        def span(first: int, last: int) -> Column:
            if last - first == 1:
                return F.lit(first)
            middle = (first + last) // 2
            return F.when(value < self.starts[middle], span(first, middle)).otherwise(span(middle, last))

        chunk = span(0, len(self.starts))
        if self.parts > 1:
            start, width = (F.element_at(F.lit(list(v)).cast("array<bigint>"), chunk + 1) for v in (self.starts, self.widths))
            part = F.floor((value - start) / width)
            chunk = chunk * self.parts + F.greatest(F.lit(0), F.least(F.lit(self.parts - 1), part))
        return F.when(value.isNotNull(), chunk.cast("long"))

    @property
    def single(self) -> bool:
        return len(self.starts) * self.parts <= 1


def plan_chunks(df: DataFrame, column: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> Chunking:
    """Cut the range of ``column`` so that a chunk holds about ``chunk_rows`` rows of the table.

    A first pass counts the rows; if they need several chunks, a second one
    finds approximate quantiles of the column to cut at, so a few readings
    far off (a gauge with a broken clock) don't crowd all others into one
    chunk. Since the table is cut by its total row count, the rows of one key
    in one chunk stay near ``chunk_rows``, however hot the key is.
    """
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    chunks = -(-row["n"] // max(1, chunk_rows))
    if chunks <= 1:
        return Chunking(column)
    cuts = min(chunks, MAX_CUTS)
    shares = [i / cuts for i in range(1, cuts)]
    if chunks > cuts:  # what is far off gets spans of its own
        shares = [0.0001, *shares, 0.9999]
    found = df.agg(F.percentile_approx(column, shares, 20_000).alias("q")).first()["q"]
    starts = sorted({int(row["lo"]), *map(int, found)})
    parts = -(-chunks // cuts)
    widths = [max(1, -(-(end - start) // parts)) for start, end in zip(starts, [*starts[1:], int(row["hi"]) + 1])]
    return Chunking(column, tuple(starts), tuple(widths), parts, max(MIN_TASKS, -(-row["n"] // TASK_ROWS)))


def with_chunk(df: DataFrame, keys: Sequence[str], chunking: Chunking) -> DataFrame:
    """Add the chunk column and cluster rows by it (nothing to do after ``clustered``).

    With several chunks the column also tells keys apart: it is the chunk's
    number times ``KEY_HASHES``, plus the key's hash. For one key it still
    grows with the chunk. It is never null and alone decides the task of a
    row, so windows, summaries and joins per ``(key, chunk)`` share one shuffle.
    Rows without an order value come first, in a chunk of their own.
    """
    if CHUNK in df.columns:
        return df
    if chunking.single:
        return df.withColumn(CHUNK, chunking.expr())
    key = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES)) if keys else F.lit(0)
    number = F.coalesce(chunking.expr(), F.lit(-1).cast("long"))
    return dealt(df.withColumn(CHUNK, number * KEY_HASHES + F.coalesce(key, F.lit(0))), chunking)


def dealt(df: DataFrame, chunking: Chunking) -> DataFrame:
    """Deal rows out by their chunk column over the planned number of tasks."""
    return df.repartition(chunking.tasks, CHUNK)


def clustered(df: DataFrame, keys: Sequence[str], chunking: Chunking,
              distinct: bool = False) -> DataFrame:
    """Cluster rows by ``(key, chunk)`` once, optionally dropping exact copies in the same step.

    The scans below partition by ``(key, chunk)``; clustering first lets the
    copy removal (a distinct over all columns, which copies share) and every
    later window and per-chunk summary reuse this one shuffle.
    """
    out = with_chunk(df, keys, chunking)
    if chunking.single:
        out = out.repartition(*keys, CHUNK)
    return out.distinct() if distinct else out


def chunk_keys(keys: Sequence[str], chunking: Chunking) -> list[str]:
    """Columns that rows of one ``(key, chunk)`` share, in sorting order.

    Of several chunks, the chunk comes first: ``join_back`` goes by it, and finds rows sorted as the scan left them.
    """
    return [*keys, CHUNK] if chunking.single else [CHUNK, *keys]


def join_back(rows: DataFrame, summary: DataFrame, keys: Sequence[str], chunking: Chunking) -> DataFrame:
    """Left join of per-chunk summary columns onto the rows, keys compared null-safely.

    The summary's side of the plan stays identical to the rows' side up to
    their shared shuffle, which Spark then runs once and reuses. The summary is
    dealt out by chunk as the rows are, so these stay where they are: the keys,
    which only settle equal hashes, must not become join keys of their own.
    """
    renamed = dealt(summary, chunking)
    for c in [*keys, CHUNK]:
        renamed = renamed.withColumnRenamed(c, f"_j_{c}")
    cond = rows[CHUNK] == renamed[f"_j_{CHUNK}"]
    for c in keys:
        mine, other = rows[c], renamed[f"_j_{c}"]
        cond = cond & F.coalesce(mine == other, mine.isNull() & other.isNull())
    return rows.join(renamed, cond, "left").drop(*[f"_j_{c}" for c in [*keys, CHUNK]])


# --------------------------------------------------------------------------
# Running aggregates
# --------------------------------------------------------------------------

#: How each running aggregate is computed inside a chunk, folded over the
#: chunks before it, and combined: (local aggregate, fold over chunk totals).
_KINDS = {
    "sum": (F.sum, F.sum),
    "count": (F.count, F.sum),
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "first": (lambda c: F.first(c, ignorenulls=True), lambda c: F.first(c, ignorenulls=True)),
    "last": (lambda c: F.last(c, ignorenulls=True), lambda c: F.last(c, ignorenulls=True)),
}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` of ``expr`` over the rows so far, named ``name``.

    ``kind`` is one of sum, count, min, max, first, last (first and last skip
    nulls). ``max`` and ``min`` also work on structs, which compare field by
    field; that is how the whole row holding an extreme is carried.
    """

    name: str
    kind: str
    expr: Column


def _combine(kind: str, earlier: Column, local: Column) -> Column:
    if kind in ("sum", "count"):
        return (F.when(earlier.isNull(), local).when(local.isNull(), earlier)
                .otherwise(earlier + local))
    if kind == "min":
        return F.least(earlier, local)
    if kind == "max":
        return F.greatest(earlier, local)
    if kind == "first":
        return F.coalesce(earlier, local)
    if kind == "last":
        return F.coalesce(local, earlier)
    raise ValueError(kind)


def _chunk_total(a: Running, order: Sequence[str], descending: bool) -> Column:
    """A chunk's total for one running aggregate; first and last follow the scan order."""
    if a.kind not in ("first", "last"):
        return _KINDS[a.kind][0](a.expr)
    rank = F.when(a.expr.isNotNull(), F.struct(*[F.col(c) for c in order]))
    earliest = (a.kind == "first") != descending
    return (F.min_by if earliest else F.max_by)(a.expr, rank)


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunking: Chunking,
            aggs: Sequence[Running], inclusive: bool = True,
            descending: bool = False, keep_chunk: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``; chunked by ``chunking``.

    ``inclusive`` makes each row's result cover itself; otherwise only the
    rows strictly before it. ``order`` must be unique within a key and
    increase with the chunked column. ``descending`` runs the scan from the
    end, so "before" means "later" (a suffix scan, e.g. the next matching row).
    ``keep_chunk`` leaves the chunk column in place, so a further scan in the
    same order finds its rows clustered and doesn't shuffle them again.
    """
    keys = list(keys)
    order_cols = [F.col(c).desc() if descending else F.col(c) for c in order]
    end = 0 if inclusive else -1
    local = with_chunk(df, keys, chunking)
    w_local = (Window.partitionBy(*chunk_keys(keys, chunking)).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, end))
    for a in aggs:
        local = local.withColumn(a.name, _KINDS[a.kind][0](a.expr).over(w_local))
    done = [] if keep_chunk else [CHUNK]
    if chunking.single:
        return local.drop(*done)

    totals = with_chunk(df, keys, chunking).groupBy(*chunk_keys(keys, chunking)).agg(
        *[_chunk_total(a, order, descending).alias(f"_t_{a.name}") for a in aggs])
    w_before = (Window.partitionBy(*keys)
                .orderBy(F.col(CHUNK).desc() if descending else F.col(CHUNK))
                .rowsBetween(Window.unboundedPreceding, -1))
    earlier = totals.select(
        *keys, CHUNK,
        *[_KINDS[a.kind][1](F.col(f"_t_{a.name}")).over(w_before).alias(f"_e_{a.name}")
          for a in aggs])
    joined = join_back(local, earlier, keys, chunking)
    for a in aggs:
        joined = joined.withColumn(a.name, _combine(a.kind, F.col(f"_e_{a.name}"), F.col(a.name)))
    return joined.drop(*done, *[f"_e_{a.name}" for a in aggs])


# --------------------------------------------------------------------------
# Neighbouring rows
# --------------------------------------------------------------------------


def neighbors(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunking: Chunking,
              payload: Column, before: int = 0, after: int = 0,
              prev_name: str = "prev_rows", next_name: str = "next_rows",
              edges_of: DataFrame | None = None) -> DataFrame:
    """Add the ``before`` preceding and ``after`` following rows of each row's key.

    ``payload`` is a struct built from each row. ``prev_name`` holds up to
    ``before`` payloads, oldest first (the last element is the row just before);
    ``next_name`` holds up to ``after`` payloads, nearest first. Rows near a
    chunk edge take their missing neighbours from the nearest non-empty chunks
    of the same key, found through a per-chunk summary of head and tail rows.
    After another scan, ``edges_of`` can name the rows as they were before it:
    the summary is then made without that scan's columns.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    base = with_chunk(df, keys, chunking).withColumn("_payload", payload)
    w = Window.partitionBy(*chunk_keys(keys, chunking)).orderBy(*order_cols)
    local = base
    if before:
        local = local.withColumn(prev_name, F.collect_list("_payload").over(
            w.rowsBetween(-before, -1)))
    if after:
        local = local.withColumn(next_name, F.collect_list("_payload").over(
            w.rowsBetween(1, after)))
    if chunking.single:
        return local.drop(CHUNK, "_payload")

    plain = base if edges_of is None else with_chunk(edges_of, keys, chunking).withColumn("_payload", payload)
    edge = (plain.withColumn("_rn", F.row_number().over(w))
            .withColumn("_is_tail", F.lead(F.lit(True), before).over(w).isNull())
            .where((F.col("_rn") <= after) | F.col("_is_tail")))
    ordered = F.array_sort(F.collect_list(F.struct(*order_cols, F.col("_rn"), F.col("_is_tail"),
                                                   F.col("_payload").alias("_p"))))
    summary = edge.groupBy(*chunk_keys(keys, chunking)).agg(ordered.alias("_edge"))
    summary = summary.select(
        *keys, CHUNK,
        F.transform(F.filter("_edge", lambda e: e["_rn"] <= after), lambda e: e["_p"]).alias("_heads"),
        F.transform(F.filter("_edge", lambda e: e["_is_tail"]), lambda e: e["_p"]).alias("_tails"))
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    cols = [*keys, CHUNK]
    if before:
        cols.append(F.flatten(F.collect_list("_tails").over(
            w_chunks.rowsBetween(-before, -1))).alias("_prev_ctx"))
    if after:
        cols.append(F.flatten(F.collect_list("_heads").over(
            w_chunks.rowsBetween(1, after))).alias("_next_ctx"))
    ctx = summary.select(*cols)
    joined = join_back(local, ctx, keys, chunking)
    if before:
        both = F.concat(F.coalesce("_prev_ctx", F.array()), F.col(prev_name))
        joined = joined.withColumn(prev_name, F.slice(
            both, F.greatest(F.size(both) - before + 1, F.lit(1)), F.lit(before)))
    if after:
        both = F.concat(F.col(next_name), F.coalesce("_next_ctx", F.array()))
        joined = joined.withColumn(next_name, F.slice(both, 1, after))
    return joined.drop(CHUNK, "_payload", "_prev_ctx", "_next_ctx")


def prev_of(rows: Column, j: int = 1) -> Column:
    """The j-th row before (1 = the row just before) from a ``neighbors`` prev array."""
    idx = F.size(rows) - (j - 1)
    return F.when(idx >= 1, F.try_element_at(rows, F.greatest(idx, F.lit(1))))


def next_of(rows: Column, j: int = 1) -> Column:
    """The j-th row after (1 = the row just after) from a ``neighbors`` next array."""
    return F.when(F.size(rows) >= j, F.try_element_at(rows, F.lit(j)))


def with_context(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunking: Chunking,
                 before: int = 0, after: int = 0) -> DataFrame:
    """Add the chunk column and, per ``(key, chunk)``, copies of neighbouring rows.

    Each chunk receives the ``before`` rows of its key that precede its first
    row and the ``after`` rows that follow its last row (from the nearest
    non-empty chunks), flagged ``_ctx = true``. Any window with a frame of at
    most ``before`` preceding and ``after`` following rows can then be
    partitioned by ``(key, _chunk)`` and give exact results for the rows with
    ``_ctx = false``, which is what a SQL ``WINDOW`` clause needs.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    base = with_chunk(df, keys, chunking).withColumn("_ctx", F.lit(False))
    if chunking.single or (before == 0 and after == 0):
        return base
    data_cols = [c for c in df.columns if c != CHUNK]
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    numbered = (base.withColumn("_rn", F.row_number().over(w))
                .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys, CHUNK))))
    edge = numbered.where((F.col("_rn") <= after) | (F.col("_rn") > F.col("_cnt") - before))
    summary = edge.groupBy(*keys, CHUNK).agg(F.array_sort(F.collect_list(F.struct(
        *order_cols, F.col("_rn"), F.col("_cnt"),
        F.struct(*[F.col(c) for c in data_cols]).alias("_row")))).alias("_edge"))
    summary = summary.select(
        *keys, CHUNK,
        F.transform(F.filter("_edge", lambda e: e["_rn"] <= after), lambda e: e["_row"]).alias("_heads"),
        F.transform(F.filter("_edge", lambda e: e["_rn"] > e["_cnt"] - before),
                    lambda e: e["_row"]).alias("_tails"))
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK)
    prev = F.flatten(F.collect_list("_tails").over(w_chunks.rowsBetween(-max(before, 1), -1)))
    nxt = F.flatten(F.collect_list("_heads").over(w_chunks.rowsBetween(1, max(after, 1))))
    ctx = summary.select(
        CHUNK,
        F.slice(prev, F.greatest(F.size(prev) - before + 1, F.lit(1)), F.lit(max(before, 1)))
        .alias("_p"),
        F.slice(nxt, 1, max(after, 1)).alias("_n"))
    parts = []
    if before:
        parts.append(F.col("_p"))
    if after:
        parts.append(F.col("_n"))
    ctx_rows = (ctx.select(CHUNK, F.explode(F.concat(*parts)).alias("_row"))
                .select("_row.*", CHUNK, F.lit(True).alias("_ctx")))
    return dealt(base.unionByName(ctx_rows), chunking)


def with_time_context(df: DataFrame, keys: Sequence[str], time_col: str, chunking: Chunking, reach: int,
                      forward: bool = False) -> DataFrame:
    """Add the chunk column plus copies of rows into the chunks whose frames reach them.

    For frames ``[t - reach, t]`` on a numeric time chunked by ``chunking``, a
    row also lands, flagged ``_ctx = true``, in every later chunk starting
    within ``reach`` after it; with ``forward`` the frames are ``[t, t + reach]``
    and the copies go to earlier chunks. A row is copied once for each chunk
    within its reach.
    """
    base = with_chunk(df, keys, chunking).withColumn("_ctx", F.lit(False))
    if chunking.single or reach <= 0:
        return base
    key = F.pmod(F.col(CHUNK), F.lit(KEY_HASHES))
    other = chunking.at(F.col(time_col) + (-reach if forward else reach)) * KEY_HASHES + key
    step = F.lit(KEY_HASHES).cast("long")
    if forward:
        span = F.when(other < F.col(CHUNK), F.sequence(other, F.col(CHUNK) - step, step))
    else:
        span = F.when(other > F.col(CHUNK), F.sequence(F.col(CHUNK) + step, other, step))
    copies = (base.withColumn("_span", span).where(F.col("_span").isNotNull())
              .withColumn(CHUNK, F.explode("_span")).drop("_span")
              .withColumn("_ctx", F.lit(True)))
    return dealt(base.unionByName(copies), chunking)
