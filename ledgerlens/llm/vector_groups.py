"""Groups of nearly equal vectors with the same label.

Vectors are turned so that their first numbers tell most about them (principal axes), put in the order of
the very first and cut into tiles. Only tiles whose ranges come close can hold nearly equal vectors. Two
tiles are compared a few numbers at a time: what the numbers not yet looked at can add is bounded by their
length, and rows that cannot reach the threshold with any row of the other tile drop out.

Equal vectors are compared once, so a vector with very many copies costs as much as any other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.staging import stage

#: Least cosine of a link.
THRESHOLD = 0.98
#: Vectors the axes are fitted on, at most. Any axes give the same result; good ones give it sooner.
FIT_ROWS = 4_000
#: Rows of a tile, at most, and rows compared with a whole tile at once.
TILE, STRIP = 4_096, 512
#: Numbers looked at first; each later step doubles them.
LEADING = 8
#: Rounding errors of a cosine stay below this.
TINY = 1e-12


def principal_axes(sample: list[np.ndarray]) -> dict[int, np.ndarray]:
    """For each length of vector in the sample, axes in the order of how much the vectors vary along them."""
    found = {}
    for size in {len(v) for v in sample}:
        rows = _units(np.stack([v for v in sample if len(v) == size]))
        found[size] = np.linalg.eigh(rows.T @ rows)[1][:, ::-1]
    return found


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _first_axis(axes: dict[int, np.ndarray]):
    """The function that adds each vector's place on the first axis."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, lead = batch.column("size").to_numpy(), np.zeros(batch.num_rows)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                units = _units(batch.column("vector").take(pa.array(rows)).flatten().to_numpy().reshape(-1, size))
                lead[rows] = (units @ axes.get(size, np.eye(size)))[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lead)], names=[*batch.schema.names, "lead"])

    return place


def linked(x: np.ndarray, y: np.ndarray, threshold: float, same: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``x``, rows of ``y`` and a table of which of these reach the threshold, all given as unit vectors.

    Where ``x`` is a part of ``y``, ``same`` is its first row there, and a pair is found only once.
    The table holds cosines; those below the threshold are NaN.
    """
    rows, columns = np.arange(len(x)), np.arange(len(y))
    cosines, low = np.zeros((len(x), len(y))), 0
    while low < x.shape[1] and len(rows) and len(columns):
        high = min(max(2 * low, LEADING), x.shape[1])
        cosines += x[:, low:high] @ y[:, low:high].T
        rest = [np.sqrt((m[:, high:] ** 2).sum(axis=1)) for m in (x, y)]
        near = cosines + np.multiply.outer(*rest) >= threshold - TINY
        if same is not None:
            near &= rows[:, None] + same < columns
        keep, other = near.any(axis=1), near.any(axis=0)
        rows, columns, x, y = rows[keep], columns[other], x[keep], y[other]
        cosines, near, low = cosines[np.ix_(keep, other)], near[np.ix_(keep, other)], high
    cosines[~near] = np.nan
    return rows, columns, cosines


def _compare(axes: dict[int, np.ndarray], threshold: float):
    """The function that links the vectors of two tiles, or of one with each other.

    For each vector with links it gives their number and the least vector it hangs together with there.
    """

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, size, first, second = (k.as_py() for k in key)
        ids, copies, tile = (group.column(c).to_numpy() for c in ("vec_id", "copies", "tile"))
        given = group.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, size)
        units = _units(given) @ axes.get(size, np.eye(size))
        upper, lower = np.flatnonzero(tile == first), np.flatnonzero(tile == second)
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        for at in range(0, len(upper), STRIP):
            strip = upper[at : at + STRIP]
            rows, columns, cosines = linked(units[strip], units[lower], threshold, at if first == second else None)
            rows, columns = strip[rows], lower[columns]
            # Where rounding could decide, take the cosine of the vectors as they were given.
            for i, j in np.argwhere(np.abs(cosines - threshold) <= TINY).tolist():
                u, v = given[rows[i]], given[columns[j]]
                if (u @ v) / (np.sqrt(u @ u) * np.sqrt(v @ v)) < threshold:
                    cosines[i, j] = np.nan
            near = ~np.isnan(cosines)
            links[rows] += near @ copies[columns]
            links[columns] += copies[rows] @ near
            for i in np.flatnonzero(near.any(axis=1)):
                joined = np.append(roots[columns[near[i]]], roots[rows[i]])
                if joined.min() != joined.max():
                    roots[np.isin(roots, joined)] = joined.min()
        some = links > 0
        return pa.table({"vec_id": ids[some], "links": links[some], "root": roots[some]})

    return compare


def near_vector_groups(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Each row's ``vec_id``, ``n_links`` (other vectors with at least this cosine) and ``component_id``.

    The component is the least vec_id that links lead to, the vector's own included. ``embeddings`` has
    vec_id (a whole number), embedding and label; other columns are left out. ``threshold`` is above 0. Only
    vectors with the same label and length are compared. Rows without label and vectors that are null, all
    zero or hold a null or non-finite number have no links. Rows without vec_id are left out; a repeated row
    is one more vector.
    """
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 becomes 0.0
    rows = embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = rows.label.isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("label", "vector")
    distinct = distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.size("vector").alias("size"))
    distinct = stage(distinct, "distinct_vectors")
    found = stage(_tile_links(distinct, threshold), "vector_links")

    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    # Two hashes stand for a vector, so that only ids and hashes are shuffled to find its copies.
    alike = ("label", F.xxhash64("vector").alias("hash"), F.xxhash64(F.lit(1), "vector").alias("other_hash"))
    repeated = distinct.where("copies > 1").select(*alike, F.col("vec_id").alias("first_id"), "copies")
    members = rows.where("vector is not null").select("vec_id", *alike).join(repeated, ["label", "hash", "other_hash"], "left")
    members = members.select("vec_id", F.coalesce("first_id", "vec_id").alias("first_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
    groups = groups.select(F.col("node").alias("first_id"), "component")
    linked_rows = members.join(links, "first_id", "left").join(groups, "first_id", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"),
    )
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked_rows.unionByName(alone)


def _tile_links(distinct: DataFrame, threshold: float) -> DataFrame:
    """``vec_id``, ``links`` and ``root`` of each vector from each pair of tiles in which it has links."""
    sample = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("vector").collect()
    axes = principal_axes([np.array(r.vector) for r in sample])
    placed = distinct.mapInArrow(_first_axis(axes), T.StructType([*distinct.schema, T.StructField("lead", T.DoubleType())]))
    order = ("label", "size", "lead", "vec_id")
    ordered = placed.repartitionByRange(-(-distinct.count() // (8 * TILE)) or 1, *order).sortWithinPartitions(*order)
    tiled = stage(ordered.withColumn("tile", F.expr(f"monotonically_increasing_id() div {TILE}")), "vector_tiles")

    # Vectors further apart than this on any axis have a lower cosine.
    reach = float(np.sqrt(max(2 - 2 * threshold, 0))) + 1e-6
    tiles = tiled.groupBy("label", "size", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    first = tiles.select("label", "size", F.col("tile").alias("first"), F.col("high").alias("first_high"))
    second = tiles.select("label", "size", F.col("tile").alias("second"), F.col("low").alias("second_low"))
    pairs = first.join(second, ["label", "size"]).where(f"first <= second and second_low <= first_high + {reach}")
    visits = pairs.withColumn("tile", F.explode(F.array_distinct(F.array("first", "second"))))
    close = f"first = second or if(tile = first, lead >= second_low - {reach}, lead <= first_high + {reach})"
    met = tiled.join(visits, ["label", "size", "tile"]).where(close)
    met = met.select("label", "size", "first", "second", "tile", "vec_id", "copies", "vector")
    return met.groupBy("label", "size", "first", "second").applyInArrow(_compare(axes, threshold), "vec_id long, links long, root long")
