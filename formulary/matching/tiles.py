"""Co-locate potentially similar vectors in tiles of bounded size.

`formulary.matching.cells` determines which vectors must be compared. Cell sizes are computed first, and
large cells are split into a grid of *tiles*, so no skewed term, brand or duplicate group can overload a task.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from formulary.matching.cells import (
    BOTH,
    CELL_KEY,
    LEFT,
    RIGHT,
    Step,
    posting_norm_bound,
    find_candidate_cells,
    post_to_terms,
    build_balanced_postings,
)
from formulary.matching.kernel import TILE_KEY, PairSelector, select_from_tiles
from formulary.schemas import make_schema

# One side of a tile holds about this many weights, including ROW_OVERHEAD per vector: roughly
# 2,000 typical products, whose score matrix takes 32 MB.
BLOCK_LOAD = 110_000
ROW_OVERHEAD = 32
TYPICAL_POSTING_LOAD = 55
# A task sorts at most about 100 MB of postings.
LOAD_PER_TASK = 12_000_000
# Number of bands used to bucket norm bounds between 0 and 1.
N_BANDS = 8


def score_cross_pairs(
    left: DataFrame,
    right: DataFrame,
    select: PairSelector,
    build_postings: Step = post_to_terms,
    **measures: DataType,
) -> DataFrame:
    """Compare the left and right vectors within each cell and return the selected pairs.

    Both sides have ``id``, ``floor``, ``terms``, ``weights`` and any columns that ``build_postings`` and
    ``select`` read. A pair can only qualify if the right `posting_norm_bound` is at least the left one.
    Each side is therefore ordered with its most promising postings first before being split into blocks,
    and only the tiles that can contain such pairs are built.
    """
    is_right = col("side") == RIGHT
    band = col("band")
    postings, load = build_balanced_postings(
        _with_side_and_load(left, LEFT).unionByName(_with_side_and_load(right, RIGHT)),
        build_postings,
        _cross_cell_stats,
    )
    own_loads = when(is_right, col("right_loads")).otherwise(col("left_loads"))
    other_loads = when(is_right, col("left_loads")).otherwise(col("right_loads"))
    own_block = _block_in_range(own_loads[band], own_loads[band + 1])
    other_block = col("other")
    tiled = (
        _with_band(postings)
        .withColumn("other", _explode_blocks(other_loads[N_BANDS - band]))
        .select(
            *_tile_columns(left),
            is_right.alias("is_right"),
            when(is_right, other_block).otherwise(own_block).alias("left_block"),
            when(is_right, own_block).otherwise(other_block).alias("right_block"),
        )
    )
    return _score_tiles(tiled, load, select, measures, one_sided=False)


def score_self_join_pairs(
    vectors: DataFrame, select: PairSelector, **measures: DataType
) -> DataFrame:
    """Self-join the vectors in each cell over the grid's upper triangle. All vectors must have the same ``floor``."""
    postings, load = build_balanced_postings(
        _with_side_and_load(vectors, BOTH), post_to_terms, _self_join_cell_stats
    )
    own_block = _block_in_range(lit(0), col("side_load"))
    other_block = col("other")
    tiled = postings.withColumn("other", _explode_blocks(col("side_load"))).select(
        *_tile_columns(vectors),
        (own_block > other_block).alias("is_right"),
        least(own_block, other_block).alias("left_block"),
        greatest(own_block, other_block).alias("right_block"),
    )
    return _score_tiles(tiled, load, select, measures, one_sided=True)


def estimate_tiled_postings(n_postings: float, n_pairs: float) -> float:
    """Estimate the number of rows shuffled for ``n_postings`` postings whose tiles must cover ``n_pairs`` pairs."""
    return n_postings + 2 * n_pairs * TYPICAL_POSTING_LOAD / BLOCK_LOAD


def _with_side_and_load(vectors: DataFrame, side: int) -> DataFrame:
    return vectors.withColumns(
        {"side": lit(side), "own_load": array_size("terms") + ROW_OVERHEAD}
    )


def _tile_columns(vectors: DataFrame) -> list[str]:
    """Return the columns needed to score a tile."""
    return [
        *CELL_KEY,
        *(name for name in vectors.columns if name not in ("cell", "reach", "reaches")),
    ]


def _level_to_band(norm_bound: Column) -> Column:
    return greatest(least(floor(norm_bound * N_BANDS), lit(N_BANDS - 1)), lit(0)).cast(
        "int"
    )


def _with_band(postings: DataFrame) -> DataFrame:
    band = _level_to_band(posting_norm_bound())
    return postings.withColumn(
        "band", when(col("side") == RIGHT, N_BANDS - 1 - band).otherwise(band)
    )


def _cross_cell_stats(postings: DataFrame) -> DataFrame:
    def cumulative_band_loads(side: int) -> Column:
        sums = (
            f"sum(if(side = {side} AND band < {edge}, own_load, 0))"
            for edge in range(N_BANDS + 1)
        )
        return array(*map(expr, sums))

    loads = cumulative_band_loads(LEFT).alias("left_loads"), cumulative_band_loads(
        RIGHT
    ).alias("right_loads")
    left_load = col("left_loads")[_level_to_band(col("offered")) + 1].cast("double")
    right_load = col("right_loads")[N_BANDS - _level_to_band(col("needed"))].cast(
        "double"
    )
    return find_candidate_cells(_with_band(postings), *loads).withColumns(
        {
            "n_pairs": left_load * right_load / TYPICAL_POSTING_LOAD**2,
            "n_postings": (left_load + right_load) / TYPICAL_POSTING_LOAD,
            "load": left_load * _n_blocks(right_load)
            + right_load * _n_blocks(left_load),
        }
    )


def _self_join_cell_stats(postings: DataFrame) -> DataFrame:
    load = col("side_load").cast("double")
    n_postings = load / TYPICAL_POSTING_LOAD
    cells = find_candidate_cells(postings, F.sum("own_load").alias("side_load"))
    return cells.withColumns(
        {
            "n_pairs": n_postings * n_postings,
            "n_postings": n_postings,
            "load": load * _n_blocks(load),
        }
    )


def _n_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


def _block_in_range(start: Column, end: Column) -> Column:
    """Assign a posting to a block by hashing its id into the load range ``[start, end)``."""
    return floor((start + pmod(xxhash64("id"), end - start)) / BLOCK_LOAD)


def _explode_blocks(load: Column) -> Column:
    return explode(sequence(lit(0), _n_blocks(load) - 1))


def _score_tiles(
    tiled: DataFrame,
    load: float,
    select: PairSelector,
    measures: dict[str, DataType],
    one_sided: bool,
) -> DataFrame:
    n_cores = tiled.sparkSession.sparkContext.defaultParallelism
    n_waves = math.ceil((load or 1) / LOAD_PER_TASK / n_cores)
    id_type = tiled.schema["id"].dataType
    schema = make_schema(left_id=id_type, right_id=id_type, **measures)
    kernel = partial(
        select_from_tiles, select=select, names=schema.names, one_sided=one_sided
    )
    partitioned = tiled.repartition(n_cores * n_waves, *TILE_KEY)
    return partitioned.sortWithinPartitions(*TILE_KEY, "is_right", "id").mapInArrow(
        kernel, schema
    )
