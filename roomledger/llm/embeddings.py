"""Near-duplicate embeddings by quantised tile products.

Vectors are scaled to unit length, rounded to 8-bit integers and dealt into
tiles.  The product of two tiles of integers is exact, and each vector's
rounding error bounds how far it can be from the true cosine: pairs that are
surely above or below the threshold are settled.  Only vectors with a pair in
between are sent again in double precision, to compute just those pairs.  A pair
of tiles returns counts and one link per vector, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.llm.common import connected_components, pinned

THRESHOLD = 0.9
TILE_VECTORS = 4096
#: Rows of a tile multiplied at a time, and pairs recomputed at a time.
_ROWS, _PAIRS = 512, 50_000
_CODED = "node bigint, tile bigint, unit binary, whole binary, scale double, error double"
_TILE = "tile bigint, nodes binary, wholes binary, scales binary, errors binary"
_FOUND = "a_tile bigint, b_tile bigint, node bigint, in_b boolean, links bigint, low bigint, doubt boolean"
#: 8-bit vectors, their scales and the bounds of their errors.
Coded = tuple[np.ndarray, np.ndarray, np.ndarray]


def quantise(unit: np.ndarray) -> Coded:
    """8-bit integers, their scale and a bound on the error's length for each unit vector."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1) + 1e-7


def possible_pairs(a: Coded, b: Coded, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Indexes of all pairs whose cosine may reach ``threshold``, and which surely do, by blocks of rows."""
    (qa, sa, ea), (qb, sb, eb) = a, b
    # Sums of products of 8-bit integers are exact in 32-bit floats up to 1040 dimensions.
    kind = np.float32 if qa.shape[1] <= 1040 else np.float64
    right = qb.T.astype(kind)
    for start in range(0, len(qa), _ROWS):
        rows = slice(start, start + _ROWS)
        product = qa[rows].astype(kind) @ right
        lowest = (threshold - (ea[rows].max() + eb.max() * (1 + ea[rows].max())) - 1e-5) / sa[rows]
        i, j = np.nonzero(product * sb.astype(kind) >= lowest[:, None].astype(kind))
        near = product[i, j].astype(float) * sa[rows][i] * sb[j]
        bound = ea[rows][i] + eb[j] * (1 + ea[rows][i])
        possible = near + bound >= threshold
        yield i[possible] + start, j[possible], (near - bound >= threshold)[possible]


def _fold(size: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest index that each of ``size`` nodes reaches over the links."""
    low = np.arange(size)
    while True:
        before = low.copy()
        for i, j in links:
            least = np.minimum(low[i], low[j])
            np.minimum.at(low, i, least)
            np.minimum.at(low, j, least)
        low = low[low]
        if (low == before).all():
            return low


def _code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each vector at unit length in double precision, and its 8-bit form."""
    for batch in batches:
        # Vectors of different lengths never share a tile.
        for tile, frame in batch.groupby("tile"):
            unit = np.array(frame["embedding"].tolist(), dtype=np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            whole, scale, error = quantise(unit)
            yield pd.DataFrame({"node": frame["node"].to_numpy(), "tile": tile, "unit": [u.tobytes() for u in unit],
                                "whole": [w.tobytes() for w in whole], "scale": scale, "error": error})


def _pack(frame: pd.DataFrame) -> pd.DataFrame:
    """A tile as one row, its vectors in the order of their nodes."""
    frame = frame.sort_values("node")
    return pd.DataFrame({"tile": [frame["tile"].iloc[0]], "nodes": [frame["node"].to_numpy(np.int64).tobytes()],
                         "wholes": [b"".join(frame["whole"])], "scales": [frame["scale"].to_numpy().tobytes()],
                         "errors": [frame["error"].to_numpy().tobytes()]})


def _unpack(nodes: bytes, wholes: bytes, scales: bytes, errors: bytes) -> tuple[np.ndarray, Coded]:
    scale = np.frombuffer(scales)
    return np.frombuffer(nodes, np.int64), (
        np.frombuffer(wholes, np.int8).reshape(len(scale), -1), scale, np.frombuffer(errors))


def _linked(nodes: np.ndarray, links: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """How many links each node has, and the first node that it reaches over them."""
    counts = np.zeros(len(nodes), dtype=np.int64)
    for i, j in links:
        counts += np.bincount(i, minlength=len(nodes)) + np.bincount(j, minlength=len(nodes))
    return counts, nodes[_fold(len(nodes), links)]


def _compare(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Sure links of two tiles, and the vectors that are in a pair in doubt."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            same = row.a_tile == row.b_tile
            a_nodes, a = _unpack(row.a_nodes, row.a_wholes, row.a_scales, row.a_errors)
            b_nodes, b = _unpack(row.b_nodes, row.b_wholes, row.b_scales, row.b_errors)
            nodes = a_nodes if same else np.concatenate([a_nodes, b_nodes])
            doubt, links = np.zeros(len(nodes), dtype=bool), []
            for i, j, sure in possible_pairs(a, b, threshold):
                if same:
                    i, j, sure = i[i < j], j[i < j], sure[i < j]
                else:
                    j = j + len(a_nodes)
                links.append((i[sure], j[sure]))
                doubt[i[~sure]] = doubt[j[~sure]] = True
            counts, low = _linked(nodes, links)
            found = np.flatnonzero((counts > 0) | doubt)
            yield pd.DataFrame({"a_tile": row.a_tile, "b_tile": row.b_tile, "node": nodes[found],
                                "in_b": (found >= len(a_nodes)), "links": counts[found], "low": low[found],
                                "doubt": doubt[found]})


def _settle(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links among the pairs in doubt of two tiles, in double precision.

    The 8-bit forms and their order are those of the first comparison, so the same pairs are in doubt.
    """
    frame = frame.sort_values(["in_b", "node"])
    same = frame["a_tile"].iloc[0] == frame["b_tile"].iloc[0]
    split = int((~frame["in_b"]).sum())
    unit = np.frombuffer(b"".join(frame["unit"])).reshape(len(frame), -1)
    whole = np.frombuffer(b"".join(frame["whole"]), np.int8).reshape(len(frame), -1)
    coded = whole, frame["scale"].to_numpy(), frame["error"].to_numpy()
    a, b = tuple(x[:split] for x in coded), tuple(x[0 if same else split:] for x in coded)
    links = []
    for i, j, sure in possible_pairs(a, b, threshold):
        j = j if same else j + split
        open_pairs = ~sure & (i < j)
        i, j = i[open_pairs], j[open_pairs]
        for at in range(0, len(i), _PAIRS):
            left, right = i[at:at + _PAIRS], j[at:at + _PAIRS]
            close = np.einsum("ij,ij->i", unit[left], unit[right]) >= threshold
            links.append((left[close], right[close]))
    counts, low = _linked(frame["node"].to_numpy(), links)
    return pd.DataFrame({"node": frame["node"].to_numpy(), "links": counts, "low": low})[counts > 0]


def near_duplicate_groups(table: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    Vectors that are NULL, zero or hold a NULL or non-finite component link
    with nothing, nor do vectors of different lengths.  ``component_id`` is
    the smallest id reachable; rows without an id take part and are never
    kept.
    """
    rows = pinned(table.select("vec_id", "embedding")).withColumn("node", F.monotonically_increasing_id())
    usable = F.expr("""embedding is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))""")
    vectors = rows.where(usable)
    tile = (F.size("embedding").cast("bigint") * 2 ** 32
            + F.pmod(F.xxhash64("node"), F.lit(-(-max(vectors.count(), 1) // TILE_VECTORS))))
    coded = pinned(vectors.select("node", tile.alias("tile"), "embedding").mapInPandas(_code, _CODED))
    tiles = pinned(coded.drop("unit").groupBy("tile").applyInPandas(_pack, _TILE))
    # Every pair of tiles is named by its two numbers; each tile goes to the pairs it is part of.
    numbers = tiles.select(F.col("tile").alias("other"), (F.col("tile") / 2 ** 32).cast("bigint").alias("dims"))
    named = tiles.withColumn("dims", (F.col("tile") / 2 ** 32).cast("bigint")).join(numbers, "dims")
    lower, upper = ((named.where(where).select(
        F.least("tile", "other").alias("a_tile"), F.greatest("tile", "other").alias("b_tile"),
        *[F.col(c).alias(f"{side}_{c}") for c in ("nodes", "wholes", "scales", "errors")]))
        for side, where in (("a", "tile <= other"), ("b", "tile >= other")))
    compared = pinned(lower.join(upper, ["a_tile", "b_tile"]).mapInPandas(
        lambda batches: _compare(batches, threshold), _FOUND))
    settled = (compared.where("doubt").select("a_tile", "b_tile", "node", "in_b").join(coded.drop("tile"), "node")
               .groupBy("a_tile", "b_tile").applyInPandas(
                   lambda frame: _settle(frame, threshold), "node bigint, links bigint, low bigint"))
    found = pinned(compared.where("links > 0").select("node", "links", "low").unionByName(settled))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    ids = rows.select("node", "vec_id")
    members = ids.join(components, "node").withColumn("named", F.col("vec_id"))
    smallest = members.groupBy("component").agg(F.min("named").alias("smallest"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    return (ids.join(counts, "node", "left")
            .join(components.join(smallest, "component").select("node", "smallest"), "node", "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
