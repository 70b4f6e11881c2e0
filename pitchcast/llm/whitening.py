"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never formed. Spark multiplies it with a few vectors at a time, by passes
over the centred rows, and a Jacobi-Davidson iteration finds its largest eigenvalues with that:

1. the subspace searched so far gives approximate eigenvectors (Rayleigh-Ritz);
2. for each of them that is not yet exact, inner MINRES steps solve the correction equation,
   projected away from it and from those already found. All equations advance with the same pass;
3. the corrections widen the subspace. An eigenvector is locked once its residual is down to the
   rounding error of double precision.

Only vectors as long as an embedding reach the driver, never rows. The fit uses whole numbers,
``floor(scale * entry)``, each distinct vector once, so copies carry no weight.

Rows whose vector is null, empty or holds a null or non-finite entry are left out, and so are those
whose length is not the table's most frequent one (of several, the largest). Fewer components than
asked for come back if the vectors vary in fewer directions; with no variance at all, there is no
row. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.llm.tables import read_table
from pitchcast.session import run_dir

EMBEDDINGS = "embeddings"
SCALE = 256
COMPONENTS = 4
# Rows of the fit that are stored, and multiplied, together.
BLOCK_ROWS = 8192
INNER_STEPS = 12
MOST_ROUNDS = 60
_EXACT = 32 * np.finfo(float).eps


@dataclass(frozen=True)
class Fit:
    """Whole-number sums over the ``rows`` distinct vectors and what was found from them."""

    rows: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float
    identity_error: float


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``x``, the entries as whole numbers, of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    valid = F.forall("v", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = table.select(F.col(id_col).alias("id"), vector.alias("v")).where(
        F.col("v").isNotNull() & (F.size("v") > 0) & valid)
    sizes = rows.groupBy(F.size("v").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    return rows.where(F.size("v") == size).select(
        "id", F.transform("v", lambda c: F.floor(c * scale).cast("long")).alias("x"))


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            rows = np.stack(batch["x"].iloc[at:at + BLOCK_ROWS])
            yield pd.DataFrame({"rows": [len(rows)], "x": [rows.tobytes()]})


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all blocks of ``part``, which makes an array of ``size`` numbers of each.
    Every task adds up its own blocks; one more adds up the tasks' sums as they come in."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            for rows, x in zip(batch["rows"], batch["x"]):
                total = total + part(np.frombuffer(x, np.int64).reshape(rows, -1))
        yield pd.DataFrame({"total": [total.tobytes()]})

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            for sums in batch["total"]:
                total = total + np.frombuffer(sums)
        yield pd.DataFrame({"total": [total.tobytes()]})

    sums = blocks.mapInPandas(parts, "total binary").repartition(1)
    return np.frombuffer(sums.mapInPandas(together, "total binary").first()["total"]).copy()


def _orthonormal(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    """The part of the columns of ``vectors`` that is new beside ``to``, as unit vectors."""
    new = []
    for column in vectors.T:
        known = np.column_stack([to, *new])
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - known @ (known.T @ column)
        if np.linalg.norm(column) > 1e-10 * size:
            new.append(column / np.linalg.norm(column))
    return np.column_stack(new) if new else vectors[:, :0]


def _corrections(multiply: Callable, values: np.ndarray, vectors: np.ndarray,
                 residuals: np.ndarray, locked: np.ndarray) -> np.ndarray:
    """MINRES on each projected correction equation ``(A - value) t = -residual``; the equations
    take their steps together, so each step is one pass over the rows."""
    count = vectors.shape[1]
    known = [np.column_stack([locked, vectors[:, i]]) for i in range(count)]

    def projected(columns: np.ndarray) -> np.ndarray:
        return np.column_stack([c - known[i] @ (known[i].T @ c) for i, c in enumerate(columns.T)])

    right = projected(-residuals)
    beta = np.linalg.norm(right, axis=0)
    active = beta > 0
    v, v_before = right / np.where(active, beta, 1), np.zeros_like(right)
    left, beta_old = beta.copy(), np.zeros(count)
    cosines, sines = np.ones((2, count)), np.zeros((2, count))
    w = np.zeros((2, *right.shape))
    result = np.zeros_like(right)
    for _ in range(INNER_STEPS):
        product = projected(multiply(v) - v * values)
        alpha = (v * product).sum(axis=0)
        following = product - v * alpha - v_before * beta_old
        beta_new = np.linalg.norm(following, axis=0)
        # Two earlier rotations on the new column of the tridiagonal matrix, then a new one.
        far = sines[0] * beta_old
        near = cosines[1] * cosines[0] * beta_old + sines[1] * alpha
        here = cosines[1] * alpha - sines[1] * cosines[0] * beta_old
        size = np.hypot(here, beta_new)
        active = active & (size > 0)
        safe = np.where(size > 0, size, 1)
        cosine, sine = here / safe, beta_new / safe
        direction = (v - w[1] * near - w[0] * far) / safe
        result += np.where(active, direction * cosine * left, 0)
        left = -sine * left
        active = active & (beta_new > 1e-14 * np.abs(values)) & (np.abs(left) > 1e-4 * beta)
        if not active.any():
            break
        cosines, sines = np.stack([cosines[1], cosine]), np.stack([sines[1], sine])
        w = np.stack([w[1], direction])
        v_before, v, beta_old = v, following / np.where(beta_new > 0, beta_new, 1), beta_new
    return projected(result)


def largest_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int,
                       count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors, of a symmetric
    matrix without negative eigenvalues, known only by its products with columns."""
    count = min(count, size)
    # A few more directions than asked for tell close eigenvalues apart.
    width = min(size, 2 * count + 4)
    start = np.random.default_rng(0).normal(size=(size, width))
    basis = _orthonormal(start, np.zeros((size, 0)))
    basis = _orthonormal(multiply(basis), np.zeros((size, 0)))
    if not basis.shape[1]:
        return np.zeros(0), np.zeros((size, 0))
    images = multiply(basis)
    best = np.full(count, np.inf)
    stalled = 0
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        turns = turns[:, ::-1]
        values, vectors, products = values[::-1], basis @ turns, images @ turns
        wanted = min(count, len(values))
        residuals = products[:, :wanted] - vectors[:, :wanted] * values[:wanted]
        errors = np.linalg.norm(residuals, axis=0)
        exact = errors <= _EXACT * np.sqrt(size) * max(values[0], 0)
        # Rounding in the passes may keep a residual just above the limit.
        stalled = stalled + 1 if (errors > best[:wanted] / 2).all() else 0
        best[:wanted] = np.minimum(best[:wanted], errors)
        if exact.all() or stalled > 2 or basis.shape[1] >= size:
            break
        if basis.shape[1] + wanted > 4 * width:
            basis, images = vectors[:, :width], products[:, :width]
        todo = np.flatnonzero(~exact)
        steps = _corrections(multiply, values[todo], vectors[:, todo], residuals[:, todo],
                             vectors[:, :wanted][:, exact])
        new = _orthonormal(steps, basis)
        if not new.shape[1]:
            break
        basis, images = np.column_stack([basis, new]), np.column_stack([images, multiply(new)])
    kept = values[:wanted] > 1e-12 * max(values[0], 0)
    return values[:wanted][kept], vectors[:, :wanted][:, kept]


def fit(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The leading components of the distinct vectors ``x``; None without a vector."""
    path = f"{run_dir(spark, 'whitening')}/distinct"
    vectors.select("x").distinct().mapInPandas(_blocks, "rows long, x binary").write.parquet(path)
    blocks = spark.read.parquet(path)
    rows = blocks.agg(F.sum("rows")).first()[0]
    if not rows:
        return None
    size = len(vectors.select("x").first()["x"])
    sums = _exact_sums(blocks, size)
    mean = np.array([s / rows for s in sums])

    def multiply(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()
        return _summed(blocks, part, columns.size).reshape(columns.shape) / rows

    total = _summed(blocks, lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0] / rows
    values, found = largest_eigenpairs(multiply, size, components) if total else (
        np.zeros(0), np.zeros((size, 0)))
    scaled = found / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled
        return (white.T @ white).ravel()
    error = 0.0
    if len(values):
        covariance = _summed(blocks, spread, len(values) ** 2).reshape(len(values), -1) / rows
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Fit(rows, sums, values, found, total, error)


def _exact_sums(blocks: DataFrame, size: int) -> np.ndarray:
    """The sum of each entry over all vectors, as Python's whole numbers of any size."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows, x in zip(batch["rows"], batch["x"]):
                sums = np.frombuffer(x, np.int64).reshape(rows, -1).sum(axis=0)
                yield pd.DataFrame({"at": np.arange(size), "value": sums})

    summed = blocks.mapInPandas(parts, "at int, value long").groupBy("at").agg(
        F.sum(F.col("value").cast("decimal(38,0)")))
    result = np.zeros(size, object)
    for at, value in summed.collect():
        result[at] = int(value)
    return result


def whiten(vectors: DataFrame, fitted: Fit | None) -> DataFrame:
    """A row for each vector and component: its exact squared deviation from the mean (times the
    number of fitted rows, squared; null if it needs more than 64 bits), the whitened coordinate,
    and the share of the variance that the component explains."""
    names = ("id", "component", "n", "deviation", "whitened", "explained", "identity_error")
    kind = vectors.schema["id"].dataType.simpleString()
    schema = ", ".join(f"{n} {t}" for n, t in zip(
        names, (kind, "int", "long", "long", "double", "double", "double")))
    if fitted is None or not len(fitted.values):
        return vectors.sparkSession.createDataFrame([], schema)
    mean = np.array([s / fitted.rows for s in fitted.sums])
    scaled = fitted.vectors / np.sqrt(fitted.values)
    count = len(fitted.values)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch["x"])
            furthest = int(np.abs(x).max()) * fitted.rows + max(map(abs, fitted.sums))
            exact = np.int64 if x.shape[1] * furthest ** 2 < 2 ** 63 else object
            off = x.astype(exact) * fitted.rows - fitted.sums.astype(exact)
            deviation = [int(d) if d < 2 ** 63 else None for d in (off * off).sum(axis=1)]
            yield pd.DataFrame({
                "id": batch["id"].repeat(count).array,
                "component": np.tile(np.arange(1, count + 1), len(x)), "n": fitted.rows,
                "deviation": pd.array(deviation, "Int64").repeat(count),
                "whitened": ((x - mean) @ scaled).ravel(),
                "explained": np.tile(fitted.values / fitted.total, len(x)),
                "identity_error": fitted.identity_error}, columns=list(names))
    return vectors.mapInPandas(rows, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's embeddings in their four leading components."""
    vectors = whole_vectors(read_table(spark, folder, EMBEDDINGS), "vec_id", "embedding")
    return whiten(vectors, fit(spark, vectors)).withColumnRenamed("id", "vec_id")
