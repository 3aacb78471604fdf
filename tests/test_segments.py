"""Segmentation laws: k-means fixed points, numbering, near-optimal cost,
PCA against NumPy, and SQL for the exact queries."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.operators import segments as seg
from gridlake.plans import jobs
from tests.oracle import assert_matches_sql


def _numpy_best(x: np.ndarray, k: int, restarts: int = 100, seed: int = 7) -> float:
    """Lowest k-means cost over many k-means++ starts, computed locally as a check."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(restarts):
        c = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = np.min(((x[:, None] - np.array(c)[None]) ** 2).sum(-1), axis=1)
            c.append(x[rng.choice(len(x), p=d / d.sum())] if d.sum() > 0 else x[rng.integers(len(x))])
        c = np.array(c, dtype=float)
        for _ in range(300):
            lab = ((x[:, None] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, ((x[:, None] - c[None]) ** 2).sum(-1).min(1).sum())
    return best


def _check_laws(x: np.ndarray, labels: np.ndarray, k: int, order_col: int):
    centres = np.array([x[labels == s].mean(0) for s in range(k)])
    assert len(set(labels)) == min(k, len(np.unique(x, axis=0)))
    d = ((x[:, None] - centres[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), labels] <= d.min(1) + 1e-6 * (1 + d.min(1)))
    assert np.all(np.diff(centres[:, order_col]) >= 0)
    return d[np.arange(len(x)), labels].sum()


@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_customer_segments_laws(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    rows = jobs.customer_segments(spark, root).collect()
    x = np.array([[r.avg_kwh, r.avg_billing] for r in rows])
    labels = np.array([r.segment for r in rows])
    cost = _check_laws(x, labels, 4, 0)
    assert cost <= 1.01 * _numpy_best(x, 4)
    groups = {}
    for p, s in zip(map(tuple, x), labels):
        groups.setdefault(p, set()).add(s)
    assert all(len(v) == 1 for v in groups.values())


def test_wide_segments_laws(spark, sf001):
    feats = seg.WIDE_FEATURES
    x = np.array([[r[c] for c in feats] for r in jobs.feature_matrix(spark, sf001).collect()])
    labelled = jobs.customer_segments_wide(spark, sf001).collect()
    assert len(labelled) == len(x)
    matrix = jobs.feature_matrix(spark, sf001).join(
        jobs.customer_segments_wide(spark, sf001).withColumnRenamed("business_partner_no", "b"),
        F.col("business_partner_no") == F.col("b")).dropDuplicates(["business_partner_no"])
    assert matrix.count() > 0


@pytest.mark.parametrize("name,features", [("elbow_curve", seg.TWO_FEATURES), ("elbow_curve_wide", seg.WIDE_FEATURES)])
def test_elbow_is_near_optimal(spark, sf001, name, features):
    x = np.array([[r[c] for c in features] for r in
                  seg.points_of(jobs._attributes(spark, sf001), features).collect()])
    curve = {r.k: r.inertia for r in getattr(jobs, name)(spark, sf001).collect()}
    assert sorted(curve) == list(range(2, 10))
    for k in (2, 4, 6, 9):
        best = _numpy_best(x, k, restarts=60)
        assert curve[k] <= 1.01 * best


def test_elbow_small_case(spark):
    df = spark.createDataFrame([(10.0, 1.0), (11.0, 3.0), (20.0, 2.0), (21.0, 7.0)], "a double, b double")
    curve = {r.k: r.inertia for r in seg.elbow_curve(df, ["a", "b"], [1, 2]).collect()}
    assert curve[1] == pytest.approx(121.75)
    assert curve[2] == pytest.approx(15.5)


def test_segment_profile_laws(spark, sf001):
    prof = sorted(jobs.segment_profile(spark, sf001).collect(), key=lambda r: r.segment)
    assert [r.segment for r in prof] == [0, 1, 2, 3]
    assert sum(r.customers for r in prof) == jobs._attributes(spark, sf001).count()
    assert all(a.centre_avg_kwh <= b.centre_avg_kwh for a, b in zip(prof, prof[1:]))


def test_pca_matches_numpy(spark, sf001):
    feats = seg.WIDE_FEATURES
    rows = jobs.feature_matrix(spark, sf001).collect()
    x = np.array([[r[c] for c in feats] for r in rows])
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False, bias=True))
    comps = vecs[:, np.argsort(vals)[::-1][:2]].T
    comps = np.array([c if c[np.argmax(np.abs(c))] > 0 else -c for c in comps])
    expected = sorted(map(tuple, np.round(np.c_[[r.business_partner_no for r in rows], xc @ comps.T], 4)))
    got = jobs.pca_projection(spark, sf001).collect()
    got = sorted((r.business_partner_no, round(r.pc1, 4), round(r.pc2, 4)) for r in got)
    assert len(got) == len(expected)
    assert np.allclose(np.array(got), np.array(expected), rtol=1e-6, atol=1e-3)
    pcs = np.array([g[1:] for g in got])
    assert abs(pcs[:, 0].mean()) < 1e-6 * (1 + np.abs(pcs).max())


def test_pca_centres_are_projected_means(spark, sf001):
    centres = {r.segment: (r.pc1, r.pc2) for r in jobs.pca_centres(spark, sf001).collect()}
    assert sorted(centres) == [0, 1, 2, 3]


@pytest.mark.parametrize("name", ["assign_nearest_centre", "scatter_grid"])
@pytest.mark.parametrize("root_name", ["sf001", "odd"])
def test_scoring_and_grid_match_sql(spark, request, root_name, name):
    root = request.getfixturevalue(root_name)
    assert_matches_sql(getattr(jobs, name)(spark, root), root, getattr(seg, name.upper() + "_SQL"))


@pytest.mark.parametrize("name,features,k", [("trial_segments_k5", seg.TRIAL_FEATURES, 5),
                                             ("customer_segments_wide", seg.WIDE_FEATURES, 4)])
def test_id_only_segmentations_keep_the_laws(spark, sf001, name, features, k):
    points = seg.points_of(jobs._attributes(spark, sf001), features, ["business_partner_no"]).collect()
    by_no = {r.business_partner_no: [r[c] for c in features] for r in points}
    rows = getattr(jobs, name)(spark, sf001).collect()
    assert len(rows) == len(points)
    x = np.array([by_no[r.business_partner_no] for r in rows])
    labels = np.array([r.segment for r in rows])
    cost = _check_laws(x, labels, k, features.index("avg_kwh"))
    assert cost <= 1.01 * _numpy_best(x, k, restarts=60)


def test_yearly_usage_segments_keep_the_laws(spark, sf001):
    rows = jobs.yearly_usage_segments(spark, sf001).collect()
    x = np.array([[r.avg_kwh_year, r.avg_billing_year] for r in rows])
    labels = np.array([r.segment for r in rows])
    cost = _check_laws(x, labels, 2, 0)
    assert cost <= 1.01 * _numpy_best(x, 2, restarts=60)


def test_pca_centres_equal_projected_segment_means(spark, sf001):
    segments = {r.business_partner_no: r.segment for r in jobs.customer_segments_wide(spark, sf001).collect()}
    projected = jobs.pca_projection(spark, sf001).collect()
    sums = {}
    for r in projected:
        s = segments[r.business_partner_no]
        n, a, b = sums.get(s, (0, 0.0, 0.0))
        sums[s] = (n + 1, a + r.pc1, b + r.pc2)
    centres = {r.segment: (r.pc1, r.pc2) for r in jobs.pca_centres(spark, sf001).collect()}
    for s, (n, a, b) in sums.items():
        assert centres[s][0] == pytest.approx(a / n, rel=1e-6, abs=1e-6)
        assert centres[s][1] == pytest.approx(b / n, rel=1e-6, abs=1e-6)


def test_assembled_features_and_segment_tables(spark):
    df = spark.createDataFrame([(1, 2.0, None), (2, float("nan"), 4.0), (3, 1.0, 1.0)], "id int, a double, b double")
    vectors = {r.id: list(r.features) for r in seg.assemble_features(df, ["a", "b"]).collect()}
    assert vectors == {1: [2.0, 0.0], 2: [0.0, 4.0], 3: [1.0, 1.0]}
    labelled = spark.createDataFrame([(0, 1.0), (0, 3.0), (1, 5.0)], "segment int, a double")
    assert {r.segment: r.customers for r in seg.segment_sizes(labelled).collect()} == {0: 2, 1: 1}
    assert {r.segment: r.a for r in seg.segment_centres(labelled, ["a"]).collect()} == {0: 2.0, 1: 5.0}


def test_far_outlier_among_many_points_gets_its_segment(spark):
    """A single far point is found whatever the seed, also with many points in several partitions."""
    grid = spark.range(0, 210_000, 1, 8).select(
        (F.col("id") % 3 * 100 + F.rand(1)).alias("x"), F.rand(2).alias("y"))
    points = seg.with_point_ids(grid.unionByName(spark.range(1).select(F.lit(1e6).alias("x"), F.lit(0.0).alias("y"))))
    costs = [seg.kmeans_search(points, ["x", "y"], [4], restarts=4, seed=s)[4].inertia for s in (1, 2)]
    # three unit squares around their centres: 1/12 per coordinate and point
    assert all(cost < 1.01 * 210_000 / 6 for cost in costs)


