"""Connected components of arbitrary graphs and of grid cells adjacent in space or time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotach.functions.times import HOUR, MICROS_PER_HOUR
from isotach.model import FACT_KEY, GRID_STEP, validate_grid_step
from isotach.operators.neighbours import tile_index
from isotach.workspace import MaterializedFrame, materialize

EDGES_PER_TASK = 500_000

# A grid block covers at most 64 x 64 points over 96 hours, about 400,000 cells.
BLOCK_POINTS = 64
BLOCK_DAYS = 4


def find_component_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node index to the smallest in its component, given edges ``left[i]``-``right[i]``."""
    parent = np.arange(node_count)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent


def find_adjacent_pairs(
    axes: Sequence[np.ndarray], steps: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of distinct cells that are exactly one step apart along a single axis.

    ``axes`` are the cells' coordinates; an axis with a step of 0 produces no pairs.
    """
    levels, codes = zip(*(np.unique(axis, return_inverse=True) for axis in axes))
    shape = [len(level) + 1 for level in levels]
    cell_ids = np.ravel_multi_index(codes, shape)
    order = np.argsort(cell_ids)
    left, right = [], []
    for dim in np.flatnonzero(steps):
        level, shifted_codes = levels[dim], list(codes)
        position = np.searchsorted(level, level + steps[dim]).clip(max=len(level) - 1)
        next_level = np.where(
            level[position] == level + steps[dim], position, len(level)
        )
        shifted_codes[dim] = next_level[codes[dim]]
        neighbour_ids = np.ravel_multi_index(shifted_codes, shape)
        candidates = order[
            np.searchsorted(cell_ids[order], neighbour_ids).clip(max=len(cell_ids) - 1)
        ]
        left.append(np.flatnonzero(cell_ids[candidates] == neighbour_ids))
        right.append(candidates[left[-1]])
    return np.concatenate(left), np.concatenate(right)


def _compute_local_components(edges: pa.Table) -> pa.Table:
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    roots = find_component_roots(
        len(encoded.dictionary), *np.split(encoded.indices.to_numpy(), 2)
    )
    return pa.table(
        {"node": encoded.dictionary, "component": encoded.dictionary.take(roots)}
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> MaterializedFrame:
    """Label each ``node`` in the edges ``a``-``b`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. Each iteration shrinks the graph by a
    constant factor, regardless of topology, until it fits in a single task.
    """
    mappings: list[MaterializedFrame] = []
    graph = materialize(edges.select("a", "b").filter("a != b").distinct(), "edges")
    while graph.count > edges_per_task:
        candidates_df = graph.rows.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        min_hash_node = F.min(
            F.struct(F.xxhash64("other", F.lit(len(mappings))), "other")
        ).other
        mappings.append(
            materialize(
                candidates_df.groupBy("node").agg(min_hash_node.alias("component")),
                "merges",
            )
        )
        contracted_df = graph.rows
        for endpoint in ("a", "b"):
            contracted_df = relabel(contracted_df, endpoint, mappings[-1])
        previous = graph
        graph = materialize(contracted_df.filter("a != b").distinct(), "edges")
        previous.free()

    node_type = graph.rows.schema["a"].dataType.simpleString()
    components_df = graph.rows.groupBy().applyInArrow(
        _compute_local_components, f"node {node_type}, component {node_type}"
    )
    labels = (
        materialize(components_df, "components")
        if graph.count
        else MaterializedFrame(components_df.limit(0), 0)
    )
    for mapping in reversed(mappings):
        previous = labels
        labels = materialize(relabel(mapping.rows, "component", labels), "components")
        previous.free()
        mapping.free()
    graph.free()
    return labels


def relabel(df: DataFrame, node_col: str, labels: MaterializedFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` with their components, leaving unmatched nodes unchanged."""
    if not labels.count:
        return df
    return (
        df.join(labels.for_lookup().toDF(node_col, "label"), node_col, "left")
        .withColumn(node_col, F.coalesce("label", node_col))
        .select(*df.columns)
    )


def label_regions(
    cells_df: DataFrame, grid_step: float = GRID_STEP, *, through_time: bool
) -> MaterializedFrame:
    """Add a ``region`` column identifying the connected component of each fact-keyed cell.

    Cells are adjacent if they are one grid step apart in lat or in lon at the same time and, with
    ``through_time``, also if they are one hour apart at the same point. Each grid block is labelled
    independently. Cells on its upper boundaries are replicated to the next block as halo cells, so
    they get a label in both, and only these few label pairs enter the global graph algorithm.
    """
    steps = (
        MICROS_PER_HOUR if through_time else 0,
        validate_grid_step(grid_step),
        grid_step,
    )

    def label_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in FACT_KEY])
        axes = [table["ts"].cast(pa.int64()), table["lat"], table["lon"]]
        roots = find_component_roots(
            len(table), *find_adjacent_pairs([axis.to_numpy() for axis in axes], steps)
        )
        return table.append_column("piece", pa.array(roots))

    ts, lat, lon = map(F.col, FACT_KEY)
    neighbourhood = [
        (ts, lat, lon),
        (ts, lat + grid_step, lon),
        (ts, lat, lon + grid_step),
    ]
    if through_time:
        neighbourhood.append((ts + HOUR, lat, lon))
    block_ids = F.array_distinct(
        F.array(*(_block_id(*cell, grid_step) for cell in neighbourhood))
    )
    block_cells_df = cells_df.withColumn("blocks", block_ids).select(
        *cells_df.columns,
        (F.size("blocks") > 1).alias("shared"),
        F.posexplode("blocks").alias("copy_no", "block"),
    )
    local_regions = materialize(
        block_cells_df.groupBy("block")
        .applyInArrow(
            label_block, f"{block_cells_df.schema.toNullable().toDDL()}, piece bigint"
        )
        .selectExpr(
            "* EXCEPT (block, piece)", "concat(string(block), piece) AS region"
        ),
        "regions",
    )
    edges_df = (
        local_regions.rows.filter("shared")
        .groupBy(*FACT_KEY)
        .agg(
            F.collect_list("region").alias("labels")
        )  # at most four blocks share a cell
        .selectExpr("array_min(labels) AS a", "explode(labels) AS b")
    )
    non_halo_df = local_regions.rows.filter("copy_no = 0").drop("shared", "copy_no")
    return MaterializedFrame(
        relabel(non_halo_df, "region", connected_components(edges_df)),
        local_regions.count,
    )


def _block_id(ts: Column, lat: Column, lon: Column, grid_step: float) -> Column:
    time_bucket = F.floor(F.unix_date(ts.cast("date")) / BLOCK_DAYS)
    return F.array(
        time_bucket,
        *(tile_index(axis, BLOCK_POINTS * grid_step) for axis in (lat, lon)),
    )
