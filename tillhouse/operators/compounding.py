"""Cumulative product with a lower bound: `value = max(floor, value * factor)` at each step.

The floor rules out a plain window product, and floating-point results only match a sequential loop
if the multiplications run in the same order. Each key's steps are therefore split into small
blocks. Only the factors are collected, in chunks of about a million, to propagate the exact value
from block to block. Once its start value is known, each block is computed independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.workspace import stash

BLOCK_STEPS = 128
BLOCKS_PER_CHUNK = 8192


def compound_with_floor(
    steps_df: DataFrame,
    key: str,
    floor: float,
    max_steps: int,
    block_steps: int = BLOCK_STEPS,
    blocks_per_chunk: int = BLOCKS_PER_CHUNK,
) -> DataFrame:
    """Add `value`, the result after each step, bit-for-bit identical to a sequential loop.

    `steps_df` must contain `step_no` (consecutive from 1 within a key, at most `max_steps`),
    `factor` and the key's `start` value.
    """

    def apply_factor(value: Column, factor: Column) -> Column:
        return F.greatest(F.lit(floor), F.nanvl(value * factor, F.lit(floor)))

    other_cols = [name for name in steps_df.columns if name not in (key, "step_no")]
    blocks_df = stash(
        steps_df.groupBy(
            key, F.expr(f"(step_no - 1) DIV {block_steps}").alias("block_no")
        ).agg(
            F.sort_array(F.collect_list(F.struct("step_no", *other_cols))).alias(
                "steps"
            )
        )
    )
    num_chunks = max(math.ceil(max_steps / (block_steps * blocks_per_chunk)), 1)
    start_values_df = _compute_block_start_values(
        blocks_df, key, apply_factor, blocks_per_chunk, num_chunks
    )
    values = F.slice(
        _running_values(F.col("steps.factor"), apply_factor), 2, block_steps
    ).alias("value")
    return (
        blocks_df.join(start_values_df, [key, "block_no"])
        .select(key, F.inline(F.arrays_zip("steps", values)))
        .select(key, "steps.*", "value")
    )


def _compute_block_start_values(
    blocks_df: DataFrame,
    key: str,
    step_fn: Callable,
    blocks_per_chunk: int,
    num_chunks: int,
) -> DataFrame:
    """Compute the start value of each block, processing one chunk of all keys per iteration."""
    block_factors = F.struct("block_no", F.col("steps.factor").alias("factors"))
    boundary_values = _running_values(
        F.col("blocks.factors"), lambda acc, factors: F.aggregate(factors, acc, step_fn)
    )
    chunk_start_df = blocks_df.filter("block_no = 0").selectExpr(
        key, "steps[0].start AS opening"
    )
    chunk_dfs = []
    for first_block in range(0, num_chunks * blocks_per_chunk, blocks_per_chunk):
        boundaries_df = stash(
            blocks_df.filter(
                F.col("block_no").between(
                    first_block, first_block + blocks_per_chunk - 1
                )
            )
            .groupBy(key)
            .agg(F.sort_array(F.collect_list(block_factors)).alias("blocks"))
            .join(chunk_start_df, key)
            .select(key, boundary_values.alias("trail"))
        )
        chunk_start_df = boundaries_df.select(
            key, F.element_at("trail", -1).alias("opening")
        )
        start_values = F.posexplode(F.slice("trail", 1, blocks_per_chunk)).alias(
            "place", "opening"
        )
        chunk_dfs.append(
            boundaries_df.select(key, start_values).withColumn(
                "block_no", F.col("place") + first_block
            )
        )
    return union_all(chunk_dfs).drop("place")


def _running_values(
    items: Column, step_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of the `opening` column followed by the running value after each item."""
    return F.aggregate(
        items,
        F.array("opening"),
        lambda acc, item: F.array_append(acc, step_fn(F.element_at(acc, -1), item)),
    )
