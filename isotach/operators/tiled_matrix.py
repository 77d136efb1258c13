"""A distributed matrix stored as tiles, and its multiplication with sets of vectors.

Both axes are split into blocks. A tile stores only the entries present in one ``row_block`` and
``col_block``, so storage scales with the number of entries however sparse the matrix is. A set of
vectors has one row per block, holding a serialized NumPy array. Spark joins and sums the blocks;
NumPy multiplies them.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 512
MAX_BROADCAST_ELEMENTS = 2**24

_NUM_PARTIAL_SUMS = 32

Batches = Iterator[pa.RecordBatch]


def assign_blocks(
    labels: DataFrame,
    key_cols: Sequence[str],
    axis: str,
    region: Column,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add ``<axis>_block``, ``_slot`` and ``_size`` to the labels of the 'row' or 'col' axis.

    A block holds up to ``block_size`` labels from one ``region``. Regions that group labels whose
    entries tend to co-occur produce fewer, denser tiles.
    """
    label_index = (
        F.row_number().over(Window.partitionBy("region").orderBy(*key_cols)) - 1
    )
    block_cols = {
        f"{axis}_block": F.expr(f"concat(region, '#', number DIV {block_size:d})"),
        f"{axis}_slot": F.expr(f"smallint(number % {block_size:d})"),
        f"{axis}_size": F.expr(
            f"least({block_size:d}, in_region - number + number % {block_size:d})"
        ),
    }
    return (
        labels.withColumn("region", region.cast("string"))
        .withColumns(
            {
                "number": label_index,
                "in_region": F.expr("count(*) OVER (PARTITION BY region)"),
            }
        )
        .withColumns(block_cols)
        .drop("region", "number", "in_region")
    )


def to_tiles(entries: DataFrame) -> DataFrame:
    """Group entries into tiles. Each has a ``value`` and the :func:`assign_blocks` columns of both axes."""
    tile_cols = ["row_block", "col_block", "row_size", "col_size"]
    array_cols = ["row_slot", "col_slot", "value"]

    def build_tile(table: pa.Table) -> pa.Table:
        serialized = {
            name: [_serialize_array(table[name].to_numpy())] for name in array_cols
        }
        return pa.table({**{name: table[name][:1] for name in tile_cols}, **serialized})

    schema = ", ".join(
        [
            entries.select(*tile_cols).schema.toNullable().toDDL(),
            _binary_schema(array_cols),
        ]
    )
    return (
        entries.select(*tile_cols, *array_cols)
        .groupBy(*tile_cols[:2])
        .applyInArrow(build_tile, schema)
    )


@dataclass(frozen=True)
class TiledMatrix:
    """The tiles from :func:`to_tiles` and the dimensions of the full matrix."""

    tiles: DataFrame
    row_count: int
    col_count: int

    def times(
        self, vectors: DataFrame, num_vectors: int, *, transposed: bool = False
    ) -> DataFrame:
        """Multiply the matrix by ``num_vectors`` vectors, passed and returned in a ``vectors`` column."""
        source, target = ("row", "col") if transposed else ("col", "row")
        target_block = f"{target}_block"

        def multiply_tile(row: dict) -> dict:
            tile = np.zeros((row[f"{target}_size"], row[f"{source}_size"]))
            tile[row[f"{target}_slot"], row[f"{source}_slot"]] = row["value"]
            return {"vectors": tile @ row["vectors"]}

        def sum_products(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            total = sum(row["vectors"] for row in deserialize_rows(batches))
            yield pa.record_batch(
                {target_block: [key[0].as_py()], "vectors": [_serialize_array(total)]}
            )

        # Spark cannot estimate the size of serialized arrays, so choose the join strategy explicitly.
        num_elements = num_vectors * (self.row_count if transposed else self.col_count)
        strategy = "broadcast" if num_elements <= MAX_BROADCAST_ELEMENTS else "merge"
        joined = self.tiles.join(vectors.hint(strategy), f"{source}_block")
        products = map_blocks(joined, target_block, multiply_tile, ["vectors"])
        return products.groupBy(target_block).applyInArrow(
            sum_products, products.schema
        )


def map_blocks(
    blocks: DataFrame,
    key_col: str,
    func: Callable[[dict], dict],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each row, returning ``key_col`` and the resulting arrays as ``output_cols``."""

    def map_batches(batches: Batches) -> Batches:
        for row in deserialize_rows(batches):
            serialized = {
                name: [_serialize_array(array)] for name, array in func(row).items()
            }
            yield pa.record_batch({key_col: [row[key_col]], **serialized})

    return blocks.mapInArrow(
        map_batches, f"{key_col} string, {_binary_schema(output_cols)}"
    )


def sum_blocks(blocks: DataFrame, func: Callable[[dict], np.ndarray]) -> np.ndarray:
    """Sum the small array ``func`` returns for each row, collecting a bounded number of partial sums."""

    def sum_partition(batches: Batches) -> Batches:
        yield pa.record_batch(
            {"subtotal": [_serialize_array(sum(map(func, deserialize_rows(batches))))]}
        )

    partial_sums = blocks.coalesce(_NUM_PARTIAL_SUMS).mapInArrow(
        sum_partition, "subtotal binary"
    )
    return sum(_deserialize_array(row.subtotal) for row in partial_sums.collect())


def deserialize_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row of the Arrow batches as a dict, with binary columns deserialized to arrays."""
    for batch in batches:
        for index in range(len(batch)):
            row = batch.slice(index, 1).to_pylist()[0]
            yield {
                name: _deserialize_array(v) if isinstance(v, bytes) else v
                for name, v in row.items()
            }


def _binary_schema(col_names: Sequence[str]) -> str:
    return ", ".join(f"{name} binary" for name in col_names)


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_array(serialized: bytes) -> np.ndarray:
    return np.load(io.BytesIO(serialized))
