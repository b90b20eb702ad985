"""Keyed running counts and sums that scale past hot keys.

``count(*) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to a
single task; when one key holds a third of the data that task holds a third
of the data.  Here each key's ordered sequence is cut into blocks by columns
that rise with the order (a time bucket, a block of lines, a block of sequence
numbers).  The running count is then

    rows of the same key in earlier blocks  +  running count inside the block.

The first term comes from a small per-(key, block) count table and a window
over it; the second from a window partitioned by (key, block), which spreads a
hot key over as many tasks as it has blocks.  No step holds a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpointed


# Blocks in one outer block, for callers whose blocks are numbered: no window then holds more of them.
BLOCKS_PER_RANGE = 4096


def _join_equal(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join on equal columns, where a null equals a null."""
    right = right.withColumnsRenamed({c: f"__r_{c}" for c in columns})
    same = [left[c].eqNullSafe(right[f"__r_{c}"]) for c in columns]
    return left.join(right, same).drop(*[f"__r_{c}" for c in columns])


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  blocks: Sequence[Column], value: Column | str | None = None, out: str = "cnt",
                  peers_share: bool = False, reuse_input: bool = False,
                  outer_blocks: Sequence[Column] = ()) -> DataFrame:
    """Add ``out``: the sum of ``value`` (or the number of rows, when ``value`` is
    None) over the rows with the same ``keys`` at or before each row.

    ``order`` orders rows within a key; ``blocks`` are expressions whose values
    never decrease along ``order``.  With ``peers_share`` rows equal in
    ``order`` share one position and each includes all of them; otherwise
    ``order`` must be unique within a key.

    ``outer_blocks`` adds a coarser level, also never decreasing along
    ``order``: the offsets of a key's blocks are then summed first over outer
    blocks and then over the blocks inside one outer block, so no window holds
    more than one outer block's blocks of a key.

    The input is read twice, once for the per-block counts and once for the
    rows.  With ``reuse_input`` it is computed once into the shared checkpoint
    folder - worth it when the input is a narrow projection of something
    costly to compute, such as parsed records.
    """
    outer_names = [f"__out{i}" for i in range(len(outer_blocks))]
    block_names = [f"__blk{i}" for i in range(len(blocks))]
    amount = F.lit(1).cast("bigint") if value is None else (F.col(value) if isinstance(value, str) else value)
    staged = df.select("*", amount.alias("__amount"),
                       *[b.alias(n) for b, n in zip(outer_blocks, outer_names)],
                       *[b.alias(n) for b, n in zip(blocks, block_names)])
    if reuse_input:
        staged = checkpointed(staged)
    outer_cols = [*keys, *outer_names]
    group_cols = [*outer_cols, *block_names]

    per_block = staged.groupBy(*group_cols).agg(F.sum("__amount").alias("__n"))
    before = Window.partitionBy(*outer_cols).orderBy(*block_names).rowsBetween(
        Window.unboundedPreceding, -1)
    base = per_block.select(*group_cols, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base"))
    if outer_names:
        per_outer = per_block.groupBy(*outer_cols).agg(F.sum("__n").alias("__m"))
        earlier = Window.partitionBy(*keys).orderBy(*outer_names).rowsBetween(Window.unboundedPreceding, -1)
        outer_base = per_outer.select(*outer_cols,
                                      F.coalesce(F.sum("__m").over(earlier), F.lit(0)).alias("__obase"))
        base = (_join_equal(base, outer_base, outer_cols)
                .select(*group_cols, (F.col("__base") + F.col("__obase")).alias("__base")))

    inside = Window.partitionBy(*group_cols).orderBy(*order)
    if not peers_share:
        inside = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = staged.withColumn("__local", F.sum("__amount").over(inside))

    joined = _join_equal(with_local, base, group_cols)
    total = F.col("__base") + F.col("__local")
    return (joined.withColumn(out, total if value is not None else total.cast("bigint"))
            .drop("__base", "__local", "__amount", *block_names, *outer_names))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  blocks: Sequence[Column], out: str = "cnt", peers_share: bool = False,
                  reuse_input: bool = False, outer_blocks: Sequence[Column] = ()) -> DataFrame:
    """:func:`running_total` counting rows."""
    return running_total(df, keys, order, blocks, None, out, peers_share, reuse_input, outer_blocks)
