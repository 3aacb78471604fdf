"""Customer segmentation: k-means, elbow curve, PCA and scoring.

Customer rows stay on the executors.  Many k-means++ starts take Lloyd steps
together, each pass over the points serving all of them, until their cost no
longer falls; the best one wins.  Every centre is then the mean of its points
and every point sits at its nearest centre.  Only centres (k x d numbers),
costs and the d x d covariance matrix ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.plans.workspace import materialize

# Feature presets: the two-feature model, the seven-feature model, the
# five-feature trial model and the yearly-usage model.
TWO_FEATURES = ["avg_kwh", "avg_billing"]
WIDE_FEATURES = ["contract_amount", "amount_act", "switch_amount", "avg_billing", "avg_kwh", "bill_qty", "payment_qty"]
TRIAL_FEATURES = ["contract_amount", "amount_act", "switch_amount", "avg_billing", "avg_kwh"]
YEARLY_FEATURES = ["avg_kwh_year", "avg_billing_year"]

# Fixed centres for scoring new customers, as (avg_kwh, avg_billing) per segment.
SCORING_CENTRES = [(350.0, 48.0), (1000.0, 130.0), (3500.0, 385.0), (12000.0, 960.0)]


@dataclass
class Segmentation:
    """A fitted segmentation: centres (row i is segment i) and their total cost."""

    features: list[str]
    centres: np.ndarray
    inertia: float
    full: bool = True


def points_of(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Feature columns as doubles with NULL and NaN as 0, plus kept columns."""
    cols = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0)).alias(c)
            for c in features]
    return df.select(*[F.col(c) for c in keep], *cols)


def squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """Struct (d2, segment) of the nearest centre; ties go to the lower segment."""
    options = [F.struct(squared_distance(features, c).alias("d2"), F.lit(i).alias("segment"))
               for i, c in enumerate(centres)]
    return F.array_min(F.array(*options))


def assign(points: DataFrame, features: Sequence[str], centres: np.ndarray) -> DataFrame:
    """Adds ``segment`` (nearest centre) and ``d2`` (squared distance to it)."""
    near = nearest_centre(features, centres)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.segment").cast("int").alias("segment"), F.col("_near.d2").alias("d2")
    ).drop("_near")


def _hash_uniform(pid: np.ndarray, model: int, step: int, seed: int) -> np.ndarray:
    """Uniform values in (0, 1) from point ids, fixed by (seed, model, step) (splitmix64)."""
    with np.errstate(over="ignore"):
        z = pid.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = z + np.uint64((seed * 1_000_003 + model * 7919 + step * 104_729) & 0xFFFFFFFFFFFFFFFF)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z = z ^ (z >> np.uint64(31))
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


def _sq_dist(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _seed_pass(points: DataFrame, features: list[str], pending: dict[int, np.ndarray], step: int,
               seed: int) -> dict[int, np.ndarray]:
    """One k-means++ step for many models at once: each model in ``pending``
    (model id -> centres so far) draws its next centre with probability
    proportional to the squared distance to its nearest centre.  The draw is
    an exponential race (smallest -log(u) / d2), so each task sends only its
    best candidate per model and Spark keeps the global minimum."""
    d = len(features)
    state = {m: np.asarray(c, dtype=float) for m, c in pending.items()}

    def race(batches):
        import pandas as pd

        for b in batches:
            x = b[features].to_numpy(dtype=float)
            pid = b["_pid"].to_numpy()
            rows = []
            for m, cs in state.items():
                u = _hash_uniform(pid, m, step, seed)
                if len(cs) == 0:
                    key = -np.log(u)
                else:
                    d2 = _sq_dist(x, cs).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                if len(key) == 0:
                    continue
                i = int(np.argmin(key))
                if np.isfinite(key[i]):
                    rows.append((m, float(key[i]), int(pid[i]), *x[i].tolist()))
            yield pd.DataFrame(rows, columns=["model", "key", "pid", *[f"x{j}" for j in range(d)]])

    schema = "model int, key double, pid long, " + ", ".join(f"x{j} double" for j in range(d))
    best = points.select("_pid", *features).mapInPandas(race, schema).groupBy("model").agg(
        F.min_by(F.struct(*[F.col(f"x{j}") for j in range(d)]), F.struct("key", "pid")).alias("x")
    )
    return {r["model"]: np.array(list(r["x"]), dtype=float) for r in best.collect()}


def _lloyd_pass(points: DataFrame, features: list[str], models: dict[int, np.ndarray]):
    """One Lloyd step for many models at once: per model and segment, the
    point count, coordinate sums and squared-distance total.  Each Arrow
    batch is reduced to those sums before Spark combines them."""
    d = len(features)

    def partials(batches):
        import pandas as pd

        for b in batches:
            x = b[features].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            out = []
            for m, cs in models.items():
                dist = _sq_dist(x, cs)
                label = dist.argmin(axis=1)
                d2 = dist[np.arange(len(x)), label]
                k = len(cs)
                counts = np.bincount(label, minlength=k)
                cost = np.bincount(label, weights=d2, minlength=k)
                sums = np.stack([np.bincount(label, weights=x[:, j], minlength=k) for j in range(d)], axis=1)
                for s in np.nonzero(counts)[0]:
                    out.append((m, int(s), int(counts[s]), float(cost[s]), *sums[s].tolist()))
            yield pd.DataFrame(out, columns=["model", "segment", "n", "cost", *[f"s{j}" for j in range(d)]])

    schema = "model int, segment int, n long, cost double, " + ", ".join(f"s{j} double" for j in range(d))
    agg = points.select(*features).mapInPandas(partials, schema).groupBy("model", "segment").agg(
        F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{j}").alias(f"s{j}") for j in range(d)]
    )
    out: dict[int, dict[int, tuple[int, float, np.ndarray]]] = {}
    for r in agg.collect():
        out.setdefault(r["model"], {})[r["segment"]] = (
            r["n"], r["cost"], np.array([r[f"s{j}"] for j in range(d)], dtype=float))
    return out


def kmeans_search(points: DataFrame, features: Sequence[str], ks: Sequence[int], restarts: int = 128,
                  seed: int = 0) -> dict[int, Segmentation]:
    """Euclidean k-means for every k in ``ks``: ``restarts`` k-means++ starts
    per k, all advanced together so that each pass over the points serves
    every start; each start runs Lloyd steps on all points until its cost no
    longer falls.  Returns the lowest-cost solution per k, preferring ones that use every segment.

    ``points`` must carry a stable ``_pid`` and be materialised: each pass
    scans it once."""
    features = list(features)
    specs = {}
    for k in ks:
        for r in range(restarts):
            specs[len(specs)] = int(k)
    centres = {m: np.zeros((0, len(features))) for m in specs}
    for step in range(max(ks)):
        pending = {m: c for m, c in centres.items() if len(c) < specs[m]}
        if not pending:
            break
        drawn = _seed_pass(points, features, pending, step, seed)
        for m in pending:
            if m in drawn:
                centres[m] = np.vstack([centres[m], drawn[m]])
    for m, k in specs.items():
        while len(centres[m]) < k:
            centres[m] = np.vstack([centres[m], centres[m][-1]])
    active = dict(centres)
    result: dict[int, tuple[float, bool, np.ndarray]] = {}
    last_cost = dict.fromkeys(active, np.inf)
    while active:
        stats = _lloyd_pass(points, features, active)
        still = {}
        for m, cs in active.items():
            seg = stats.get(m, {})
            new = cs.copy()
            for s, (n, _, total) in seg.items():
                new[s] = total / n
            cost = sum(v[1] for v in seg.values())
            full = len(seg) == len(cs)
            # sums over several tasks may differ in their last digits
            if np.array_equal(new, cs) or cost >= last_cost[m] * (1 - 1e-13):
                result[m] = (cost, full, cs)
            else:
                still[m] = new
            last_cost[m] = cost
        active = still
    best: dict[int, Segmentation] = {}
    for m, (cost, full, cs) in result.items():
        k = specs[m]
        current = best.get(k)
        rank = (not full, cost)
        if current is None or rank < (not current.full, current.inertia):
            best[k] = Segmentation(features, cs, cost, full)
    return best


def order_centres(centres: np.ndarray, features: Sequence[str], by: str) -> np.ndarray:
    """Centres sorted by the ``by`` coordinate, then by the others."""
    i = list(features).index(by)
    order = sorted(range(len(centres)), key=lambda r: (centres[r, i], *centres[r]))
    return centres[order]


def with_point_ids(points: DataFrame) -> DataFrame:
    """Materialises the points with a stable ``_pid`` per row."""
    return materialize(points.withColumn("_pid", F.monotonically_increasing_id()))


def fit_segments(points: DataFrame, features: Sequence[str], k: int, order_by: str | None = None,
                 seed: int = 0, restarts: int = 128) -> Segmentation:
    """Euclidean k-means on unscaled features (best of ``restarts``), with
    centres renumbered by ascending ``order_by`` coordinate."""
    fit = kmeans_search(points, features, [k], restarts=restarts, seed=seed)[k]
    if order_by is not None:
        fit.centres = order_centres(fit.centres, features, order_by)
    return fit


def segment_customers(df: DataFrame, features: Sequence[str], k: int, order_by: str, keep: Sequence[str] = (),
                      seed: int = 0, restarts: int = 128) -> tuple[DataFrame, Segmentation]:
    """Labels every row with its segment (0..k-1, numbered by ascending
    centre ``order_by``, ties to the lower number); returns the labelled rows
    and the fit."""
    points = with_point_ids(points_of(df, features, keep))
    fit = fit_segments(points, features, k, order_by=order_by, seed=seed, restarts=restarts)
    labelled = assign(points, features, fit.centres).drop("d2", "_pid")
    return labelled, fit


def elbow_curve(df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(2, 10), seed: int = 0,
                restarts: int = 128) -> DataFrame:
    """(k, inertia) for each k: the total squared distance of a converged
    k-means solution (a sum, not a mean).  All k share the passes."""
    points = with_point_ids(points_of(df, features))
    fits = kmeans_search(points, features, list(ks), restarts=restarts, seed=seed)
    return df.sparkSession.createDataFrame([(int(k), float(fits[k].inertia)) for k in ks], "k int, inertia double")


def segment_profile(labelled: DataFrame, features: Sequence[str], prefix: str = "centre_") -> DataFrame:
    """Size and mean of each segment."""
    return labelled.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(prefix + c) for c in features]
    )


def assign_nearest_centre(points: DataFrame, features: Sequence[str], centres: Sequence[Sequence[float]],
                          keep: Sequence[str] = ()) -> DataFrame:
    """Scores rows against fixed centres: nearest segment (ties to the lower
    number) and Euclidean distance to it."""
    pts = points_of(points, features, keep)
    near = nearest_centre(features, np.asarray(centres, dtype=float))
    return pts.select(*keep, near["segment"].cast("int").alias("segment"), F.sqrt(near["d2"]).alias("distance"))


# ---------------------------------------------------------------- PCA


@dataclass
class Projection:
    """Feature means and unit components (rows), each signed so that its
    largest-magnitude loading is positive."""

    features: list[str]
    means: np.ndarray
    components: np.ndarray


def fit_pca(points: DataFrame, features: Sequence[str], n: int = 2) -> Projection:
    """Principal components of the population covariance matrix.

    One aggregate computes every mean and pairwise population covariance;
    the d x d eigenproblem is then solved on the driver."""
    features = list(features)
    d = len(features)
    aggs = [F.avg(c).alias(f"m{i}") for i, c in enumerate(features)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    aggs += [F.covar_pop(features[i], features[j]).alias(f"c{i}_{j}") for i, j in pairs]
    row = points.agg(*aggs).first()
    means = np.array([row[f"m{i}"] or 0.0 for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:n]
    comps = vectors[:, order].T
    for r in range(comps.shape[0]):
        if comps[r, np.argmax(np.abs(comps[r]))] < 0:
            comps[r] = -comps[r]
    return Projection(features, means, comps)


def project(df: DataFrame, pca: Projection, keep: Sequence[str] = (), names=("pc1", "pc2")) -> DataFrame:
    """Dot products of the centred features with each component."""
    cols = []
    for comp, name in zip(pca.components, names):
        expr = F.lit(0.0)
        for c, m, w in zip(pca.features, pca.means, comp):
            expr = expr + (F.col(c) - F.lit(float(m))) * F.lit(float(w))
        cols.append(expr.alias(name))
    return df.select(*keep, *cols)


# ---------------------------------------------------------------- scatter grid


def scatter_grid(points: DataFrame, x: str, y: str, bins: int = 50, label: str | None = None) -> DataFrame:
    """Counts per cell of a ``bins`` x ``bins`` grid spanning each axis's
    range; the maximum falls in the last bin, and a flat axis in bin 1.  With
    ``label`` (a column such as the segment) each cell is counted per label.

    The range comes from one small aggregate; the binning is one pass with
    partial counting, so only non-empty cells move."""
    stats = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()

    def bin_of(col: str, lo, hi) -> Column:
        if lo is None or hi is None or hi == lo:
            return F.lit(1)
        raw = F.floor((F.col(col) - F.lit(lo)) / F.lit(hi - lo) * bins) + 1
        return F.least(raw, F.lit(bins)).cast("int")

    return points.groupBy(
        bin_of(x, stats[0], stats[1]).alias("x_bin"), bin_of(y, stats[2], stats[3]).alias("y_bin"),
        *([label] if label else []),
    ).agg(F.count(F.lit(1)).alias("points"))


# ---------------------------------------------------------------- result statements (DuckDB)

def _result_statements(centres) -> dict[str, str]:
    from gridlake.operators.attributes import CUSTOMER_ATTRIBUTES_SQL

    pts = (f"p AS (SELECT business_partner_no, coalesce(avg_kwh, 0) AS x, coalesce(avg_billing, 0) AS y "
           f"FROM ({CUSTOMER_ATTRIBUTES_SQL}))")
    options = ", ".join(f"{{'d2': (x - {cx}) * (x - {cx}) + (y - {cy}) * (y - {cy}), 'segment': {i}}}"
                        for i, (cx, cy) in enumerate(centres))
    nearest = f"""WITH {pts}, n AS (SELECT business_partner_no, list_min([{options}]) AS best FROM p)
SELECT business_partner_no, CAST(best.segment AS INTEGER) AS segment, sqrt(best.d2) AS distance FROM n"""
    grid = f"""WITH {pts}, r AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM p),
b AS (SELECT CASE WHEN x1 = x0 THEN 1 ELSE least(CAST(floor((x - x0) / (x1 - x0) * 50) AS INTEGER) + 1, 50) END AS x_bin,
             CASE WHEN y1 = y0 THEN 1 ELSE least(CAST(floor((y - y0) / (y1 - y0) * 50) AS INTEGER) + 1, 50) END AS y_bin
      FROM p, r)
SELECT x_bin, y_bin, count(*) AS points FROM b GROUP BY 1, 2"""
    return {"assign_nearest_centre": nearest, "scatter_grid": grid}


def assemble_features(df: DataFrame, features: Sequence[str], output: str = "features") -> DataFrame:
    """Adds an MLlib vector column of the features, NULL and NaN as 0, for
    use with MLlib estimators."""
    from pyspark.ml.feature import VectorAssembler

    filled = df.select("*", *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                         F.lit(0.0)).alias(f"_f{i}") for i, c in enumerate(features)])
    cols = [f"_f{i}" for i in range(len(features))]
    return VectorAssembler(inputCols=cols, outputCol=output).transform(filled).drop(*cols)


def segment_sizes(labelled: DataFrame) -> DataFrame:
    """Customers per segment."""
    return labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_centres(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per segment with the mean of each feature."""
    return labelled.groupBy("segment").agg(*[F.avg(c).alias(c) for c in features])


_STATEMENTS = _result_statements(SCORING_CENTRES)

# DuckDB statements of the scoring against the fixed centres and of the scatter grid.
ASSIGN_NEAREST_CENTRE_SQL = _STATEMENTS["assign_nearest_centre"]
SCATTER_GRID_SQL = _STATEMENTS["scatter_grid"]
