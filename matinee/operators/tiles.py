"""Blockwise pairwise scoring that avoids materialising a row for each pair.

Spark partitions two tables into blocks of bounded size and groups one block from each into a *tile*. A NumPy kernel
scores the tile, and the task emits only the selected pairs.

When both tables have many blocks, replicating rows to every tile would make the shuffle quadratic. In that case, one
table is stored as *shards*, and each task runs a *sweep*: it holds one block of the other table in memory while
scanning a bounded number of shards.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matinee.session import parallelism

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]
Block = dict[str, pa.Array]
"""Named arrays, which may differ in length."""

SHARDS_PER_SWEEP = 32

_MIN_BLOCK_ROWS = 256
_TILES_PER_TASK = 2
_MAX_TASKS = 1_000_000


def compute_block_count(n_rows: int, block_rows: int, target_blocks: int = 1) -> int:
    """Return the block count for about ``block_rows`` rows per block.

    The count is raised towards ``target_blocks`` as long as blocks keep at least ``_MIN_BLOCK_ROWS`` rows.
    """
    return max(
        1, math.ceil(n_rows / block_rows), min(target_blocks, n_rows // _MIN_BLOCK_ROWS)
    )


def assign_block(id_column: str, blocks: str | int) -> Column:
    """Hash ``id_column`` to a block index. ``blocks`` is the block count, as a column name or an integer."""
    return F.pmod(
        F.xxhash64(id_column),
        F.col(blocks) if isinstance(blocks, str) else F.lit(blocks),
    )


def explode_blocks(blocks: str) -> Column:
    """Return a generator expression that replicates a row once per block index."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))


def group_by_tile(
    rows: DataFrame, number: Column, n_tiles: int, group_columns: Sequence[str] = ()
) -> GroupedData:
    """Group rows by ``group_columns`` and tile ``number``, partitioning tiles round-robin rather than by hash.

    ``n_tiles`` is the approximate total tile count. Each task gets only a few tiles, so retries are cheap.
    """
    n_tasks = max(
        parallelism(rows.sparkSession),
        min(math.ceil(n_tiles / _TILES_PER_TASK), _MAX_TASKS),
    )
    task_offset = F.hash(*group_columns) if group_columns else F.lit(0)
    assigned = rows.withColumns(
        {
            "tile": number,
            "task": F.pmod(number + task_offset, F.lit(n_tasks)).cast("int"),
        }
    )
    return assigned.repartitionById(n_tasks, "task").groupBy(
        "task", *group_columns, "tile"
    )


def score_tiles(
    left: DataFrame,
    right: DataFrame,
    ids: tuple[str, str],
    kernel: Kernel,
    schema: str,
    n_tiles: int,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Run ``kernel`` on every pair of ``left`` and ``right`` blocks within each ``group_columns`` group.

    Both sides must have their group's block counts in ``left_blocks`` and ``right_blocks``. ``ids`` names the
    column that assigns each side's rows to a block; that column must not exist on the other side.
    """
    left_id, right_id = ids

    def score_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        sides = [tile.filter(pc.is_valid(tile[id_column])) for id_column in ids]
        if all(map(len, sides)):
            yield from kernel(*sides)

    left = left.withColumns(
        {
            "row": assign_block(left_id, "left_blocks"),
            "column": explode_blocks("right_blocks"),
        }
    )
    right = right.withColumns(
        {
            "column": assign_block(right_id, "right_blocks"),
            "row": explode_blocks("left_blocks"),
        }
    )
    combined = left.unionByName(right, allowMissingColumns=True)
    return group_by_tile(
        combined,
        F.col("row") * F.col("right_blocks") + F.col("column"),
        n_tiles,
        group_columns,
    ).applyInArrow(score_tile, schema)


def columns_of(rows: pa.Table) -> Block:
    """Convert an Arrow table to a ``Block`` with one array per column."""
    return {name: rows[name].combine_chunks() for name in rows.column_names}


def pack_blocks(
    rows: DataFrame,
    number: Column,
    blocks: int,
    prepare: Callable[[pa.Table], Block] = columns_of,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``prepare`` to each block and serialise the result as one ``(number, arrays)`` row.

    See ``group_by_tile`` for how rows are grouped into blocks.
    """
    columns = rows.columns

    def serialize_block(block: pa.Table) -> pa.Table:
        arrays = prepare(block.select(columns))
        row = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, row.schema) as writer:
            writer.write_batch(row)
        return pa.table(
            {
                "number": block["tile"][:1].cast(pa.int32()),
                "arrays": [sink.getvalue().to_pybytes()],
            }
        )

    return group_by_tile(rows, number, blocks, group_columns).applyInArrow(
        serialize_block, "number int, arrays binary"
    )


def compute_sweep_count(n_shards: int) -> int:
    """Return the number of sweeps needed to pair one block with ``n_shards`` shards."""
    return math.ceil(n_shards / SHARDS_PER_SWEEP)


def sweep_shards(
    blocks: DataFrame,
    n_blocks: int,
    shards: DataFrame,
    n_shards: int,
    kernel: Callable[[Block, Iterator[Block]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``kernel`` on every block against batches of shards, covering each block-shard pair exactly once.

    Both inputs come from ``pack_blocks``, and ``shards`` should be a materialised table. Tasks read them in place,
    so neither side is replicated on disk.
    """

    def deserialize_block(value: pa.Scalar) -> Block:
        row = pa.ipc.open_stream(value.as_py()).read_next_batch()
        return {name: row[name].values for name in row.schema.names}

    def iter_block_then_shards(
        pairs: Iterator[tuple[pa.Scalar, ...]],
    ) -> Iterator[Block]:
        for index, (_, block, shard) in enumerate(pairs):
            if not index:
                yield deserialize_block(block)
            yield deserialize_block(shard)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["number"], batch["arrays"], batch["shard"])
        )
        for _, block_pairs in groupby(pairs, key=lambda pair: pair[0].as_py()):
            values = iter_block_then_shards(block_pairs)
            yield from kernel(next(values), values)
        pa.default_memory_pool().release_unused()

    coalesced_shards = shards.select(F.col("arrays").alias("shard")).coalesce(
        compute_sweep_count(n_shards)
    )
    pairs = coalesced_shards.hint("shuffle_replicate_nl").crossJoin(
        blocks.repartitionById(n_blocks, "number")
    )
    return pairs.mapInArrow(process_partition, schema)


def group_values_by_key(keys: np.ndarray, values: np.ndarray) -> dict[int, np.ndarray]:
    """Group ``values`` by their integer ``keys``, for use inside a kernel."""
    order = np.argsort(keys)
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys.tolist(), np.split(values[order], starts[1:])))
