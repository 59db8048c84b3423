"""Invert a sparse square matrix stored as zero-indexed ``(row, column, value)`` entries (COO format)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, lit, sequence, when

from loanreach.sources.scratch import materialize

TILE_SIZE = 512


def invert(entries: DataFrame, size: int, tile_size: int = TILE_SIZE) -> DataFrame:
    """Invert a diagonally dominant matrix by block Gauss-Jordan elimination, with one pass per diagonal tile."""
    n_tiles = -(-size // tile_size)
    for pivot in range(n_tiles):
        entries = materialize(
            _eliminate_pivot_tile(entries, size, tile_size, n_tiles, pivot)
        )
    return entries


def _eliminate_pivot_tile(
    entries: DataFrame, size: int, tile_size: int, n_tiles: int, pivot: int
) -> DataFrame:
    """Update each tile ``(i, j)`` from itself, the pivot tile, and tiles ``(i, pivot)`` and ``(pivot, j)``."""

    def explode_tiles(index_col: str) -> Column:
        tile = floor(col(index_col) / tile_size)
        return explode(
            when(tile == pivot, sequence(lit(0), lit(n_tiles - 1))).otherwise(
                array(tile)
            )
        )

    def update_tile(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in key)
        rows, columns, values = (
            group[name].to_numpy() for name in ("row", "column", "value")
        )

        def build_tile(tile_row: int, tile_column: int) -> np.ndarray:
            mask = (rows // tile_size == tile_row) & (
                columns // tile_size == tile_column
            )
            dense = np.zeros(
                [
                    min(tile_size, size - index * tile_size)
                    for index in (tile_row, tile_column)
                ]
            )
            np.add.at(
                dense, (rows[mask] % tile_size, columns[mask] % tile_size), values[mask]
            )
            return dense

        result = np.linalg.inv(build_tile(pivot, pivot))
        if j != pivot:
            result = result @ build_tile(pivot, j)
        if i != pivot:
            result = (0 if j == pivot else build_tile(i, j)) - build_tile(
                i, pivot
            ) @ result
        r, c = result.nonzero()
        return pa.table(
            {
                "row": r + i * tile_size,
                "column": c + j * tile_size,
                "value": result[r, c],
            }
        )

    replicated = entries.withColumn("tile_row", explode_tiles("row")).withColumn(
        "tile_column", explode_tiles("column")
    )
    return replicated.groupBy("tile_row", "tile_column").applyInArrow(
        update_tile, "row long, column long, value double"
    )
