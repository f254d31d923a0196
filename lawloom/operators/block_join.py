"""A salted inner join that handles key skew on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lawloom.functions.columns import or_default
from lawloom.operators.frames import union_all
from lawloom.sources.scratch import materialize_counting

BLOCK_ROWS = 500
_BLOCK_PAIRS_PER_TASK = 40
_MAX_TASKS = 100_000


def join_in_blocks(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on ``join_keys``, distributing the matches of each hot key across many tasks.

    Adaptive query execution sizes tasks by their input, so it misses keys where a few thousand rows per
    side produce millions of matches. Rows with such keys are salted into blocks on each side, and every
    pair of left and right blocks becomes a separate join key.
    """
    sides = {"left": left, "right": right}
    tagged_keys = union_all(
        df.select(*join_keys, F.lit(side).alias("side")) for side, df in sides.items()
    )
    block_counts = tagged_keys.groupBy(*join_keys).agg(
        *(
            F.ceil(F.count_if(F.col("side") == side) / BLOCK_ROWS).alias(
                f"_{side}_blocks"
            )
            for side in sides
        )
    )
    block_pairs = F.col("_left_blocks") * F.col("_right_blocks")
    hot_keys, num_hot_keys = materialize_counting(block_counts.filter(block_pairs > 1))
    if not num_hot_keys:
        return left.join(right, list(join_keys))

    salted_keys = [*join_keys, "_left_block", "_right_block"]
    total_block_pairs = hot_keys.agg(F.sum(block_pairs)).first()[0]
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        shuffle_partitions + total_block_pairs // _BLOCK_PAIRS_PER_TASK, _MAX_TASKS
    )

    def salt_side(this_side: str, other_side: str) -> DataFrame:
        num_blocks, num_other_blocks = (
            or_default(f"_{side}_blocks", 1) for side in (this_side, other_side)
        )
        df = sides[this_side].join(hot_keys, list(join_keys), "left")
        return df.select(
            *sides[this_side].columns,
            F.pmod(F.xxhash64(*sides[this_side].columns), num_blocks).alias(
                f"_{this_side}_block"
            ),
            F.explode(F.sequence(F.lit(0), num_other_blocks - 1)).alias(
                f"_{other_side}_block"
            ),
        ).repartition(num_partitions, *salted_keys)

    return (
        salt_side("left", "right")
        .join(salt_side("right", "left"), salted_keys)
        .drop("_left_block", "_right_block")
    )
