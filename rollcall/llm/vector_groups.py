"""Groups embeddings that point in nearly the same direction.

Spherical k-means divides the vectors into cells, and blocks of vectors inside a cell are
compared by matrix products. A vector that lies so near the border of another cell that a
partner may be behind it visits that cell too, if it is one of the nearest ones. So the visits
of a vector do not grow with the table. A link is lost only if its vectors lie far from all
centres and in cells that are not near each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.storage import stored

COSINE = 0.9
#: Vectors from which the centres are learned, at most, and rounds of learning.
SAMPLE, ROUNDS = 20_000, 8
#: Vectors in a cell, about, while the sample has enough for each centre to learn from.
CELL, SAMPLED_PER_CELL = 256, 16
#: Cells that a vector is compared in, at most.
VISITS = 8
#: Vectors on either side of one matrix product.
BLOCK = 2048


def unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = ROUNDS) -> np.ndarray:
    """Unit centres of at most ``cells`` cells of unit ``vectors``."""
    centres = vectors[np.random.default_rng(6).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _cells_of(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, cell and whether it is the home, for the home of each vector and the cells it visits.

    Partners are at most ``sqrt(2 - 2 * cosine)`` apart. If a partner's home is another
    cell, the vector is no farther than that from the plane between the two centres. The
    vector of the higher cell makes the visit, if the other cell is among its ``VISITS`` nearest.
    """
    dots = vectors @ centres.T
    home = dots.argmax(1)
    squares = (centres**2).sum(1)
    apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * centres @ centres.T, 0))
    near = dots.max(1)[:, None] - dots <= np.sqrt(2 - 2 * cosine) * apart[home] + 1e-7
    near &= np.arange(len(centres)) < home[:, None]
    if len(centres) > VISITS:
        near &= dots >= np.partition(dots, -VISITS, 1)[:, -VISITS, None]
    near[np.arange(len(vectors)), home] = True
    row, cell = np.nonzero(near)
    return row, cell, cell == home[row]


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """For each linked vector of a block pair its number of links and the smallest id of its component there."""
    left, right = rows[rows["side"] != 1], rows[rows["side"] != 0]
    none = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("vec", "links", "root")})
    if not len(left) or not len(right):
        return none
    linked = unit(left["embedding"]) @ unit(right["embedding"]).T >= cosine
    linked &= left["vec"].to_numpy()[:, None] != right["vec"].to_numpy()
    ons, offs = linked.any(1), linked.any(0)
    linked, left, right = linked[ons][:, offs], left[ons], right[offs]
    if not len(left):
        return none
    a, b, far = left["vec"].to_numpy().copy(), right["vec"].to_numpy().copy(), np.iinfo(np.int64).max
    while True:
        nearest = np.minimum(b, np.where(linked, a[:, None], far).min(0))
        spread = np.minimum(a, np.where(linked, nearest, far).min(1))
        if (nearest == b).all() and (spread == a).all():
            break
        a, b = spread, nearest
    one = pd.DataFrame({"vec": left["vec"], "links": linked @ right["copies"].to_numpy(), "root": a})
    if (rows["side"] == 2).all():
        return one
    return pd.concat([one, pd.DataFrame({"vec": right["vec"], "links": left["copies"].to_numpy() @ linked, "root": b})])


def _compare(vectors: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lengths = frame["embedding"].map(len)
            for length in set(lengths) - {centres.shape[1]}:
                yield frame[lengths == length].assign(cell=-length, home=True)
            frame = frame[lengths == centres.shape[1]]
            for start in range(0, len(frame), 1000):
                part = frame.iloc[start : start + 1000]
                row, cell, home = _cells_of(unit(part["embedding"]), centres, cosine)
                yield part.iloc[row].assign(cell=cell, home=home)

    placed = stored(vectors.mapInPandas(place, "vec long, copies long, embedding array<float>, cell int, home boolean"), "vector-cells")
    blocks = lambda home: F.greatest(F.lit(1), F.ceil(F.count_if(home) / BLOCK))
    sizes = placed.groupBy("cell").agg(blocks(F.col("home")).alias("homes"), blocks(~F.col("home")).alias("visits"))
    placed = placed.join(F.broadcast(sizes), "cell")  # a row for each centre
    row = ["vec", "copies", "embedding", "cell"]
    own = F.pmod(F.xxhash64("vec"), F.when(F.col("home"), F.col("homes")).otherwise(F.col("visits"))).alias("own")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)).alias("other")
    homes, visitors = placed.where("home"), placed.where("not home")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    tasks = (
        homes.select(*row, own, each("homes"))
        .select(*row, F.lit(False).alias("visit"), F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), side.alias("side"))
        .unionByName(homes.select(*row, own, each("visits")).select(*row, F.lit(True).alias("visit"), F.col("own").alias("one"), F.col("other").alias("two"), F.lit(0).alias("side")))
        .unionByName(visitors.select(*row, own, each("homes")).select(*row, F.lit(True).alias("visit"), F.col("other").alias("one"), F.col("own").alias("two"), F.lit(1).alias("side")))
    )
    return tasks.groupBy("cell", "visit", "one", "two").applyInPandas(lambda rows: _links(rows, cosine), "vec long, links long, root long")


def vector_groups(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each distinct row of ``embeddings``.

    Vectors are linked if their cosine, in double precision, is at least ``cosine``.
    ``component_id`` is the smallest id that links lead to; ``kept`` marks that vector.
    Vectors link with nothing if they are null or zero or hold null or non-finite
    components; so do rows without an id. Vectors of different lengths have no cosine; those
    of another length than most share a cell. The number of cells grows with the number of
    vectors up to ``SAMPLE / SAMPLED_PER_CELL``; larger tables want a larger sample.
    """
    rows = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).distinct(), "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    good = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    length = good.agg(F.mode(F.size("embedding"))).first()[0] or 0
    distinct = stored(
        good.groupBy("embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "vectors"
    ).select("vec", "copies", "embedding")
    sample = [r[0] for r in distinct.where(F.size("embedding") == length).orderBy(F.xxhash64("vec")).limit(SAMPLE).select("embedding").collect()]
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    centres = spherical_kmeans(unit(sample), min(-(-distinct.count() // CELL), -(-len(sample) // SAMPLED_PER_CELL)))
    found = stored(_compare(distinct, centres, cosine), "vector-links")
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("vec", "root")).toDF("vec", "component")
    facts = distinct.join(links, "vec", "left").join(groups, "vec", "left").withColumnRenamed("embedding", "same")
    linkable = F.col("vec_id").isNotNull() & (F.col("embedding") == F.col("same"))
    return rows.join(facts, linkable, "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("component", "vec", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
