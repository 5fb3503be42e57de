"""Recommender: SQL references, brute-force neighbour checks and hand-made cases."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from mercato.operators import recommend as rec
from mercato.plans import recommend_jobs
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("name,sql", [
    ("active_reviews", rec.ACTIVE_REVIEWS_SQL),
    ("active_reviews_by_product", rec.ACTIVE_REVIEWS_BY_PRODUCT_SQL),
    ("rating_matrix", rec.RATING_MATRIX_SQL),
    ("customer_vectors", rec.CUSTOMER_VECTORS_SQL),
    ("known_customers", rec.KNOWN_CUSTOMERS_SQL),
    ("similar_customers", rec.SIMILAR_CUSTOMERS_SQL),
    ("similar_customers_euclidean", rec.SIMILAR_CUSTOMERS_EUCLIDEAN_SQL),
])
def test_matches_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(recommend_jobs, name)(spark, sf01), sf01, sql)


def brute_force(matrix_rows, k, metric):
    custs = sorted({c for c, _, _ in matrix_rows})
    items = sorted({i for _, i, _ in matrix_rows})
    ci = {c: n for n, c in enumerate(custs)}
    ii = {i: n for n, i in enumerate(items)}
    m = np.zeros((len(custs), len(items)))
    for c, i, r in matrix_rows:
        m[ci[c], ii[i]] = r
    out = {}
    for a in range(len(custs)):
        ds = []
        for b in range(len(custs)):
            if a == b:
                continue
            if metric == "cosine":
                na, nb = np.linalg.norm(m[a]), np.linalg.norm(m[b])
                d = 1.0 if na == 0 or nb == 0 else 1 - float(m[a] @ m[b]) / (na * nb)
            else:
                d = float(np.linalg.norm(m[a] - m[b]))
            ds.append((round(d, 9), custs[b], d))
        ds.sort()
        out[custs[a]] = [(nb, d) for _, nb, d in ds[:k]]
    return out


@pytest.mark.parametrize("metric", ["cosine", "euclidean"])
def test_neighbors_equal_brute_force_across_blocks(spark, sf01, metric):
    matrix = recommend_jobs.rating_matrix(spark, sf01)
    rows = [tuple(r) for r in matrix.collect()]
    want = brute_force(rows, 3, metric)
    got = {}
    for r in rec.similar_customers(matrix, k=3, metric=metric, block_size=16).collect():
        got.setdefault(r.customer_id, []).append((r.rank, r.neighbor_id, r.distance))
    assert set(got) == set(want)
    for c, lst in got.items():
        lst.sort()
        assert [n for _, n, _ in lst] == [n for n, _ in want[c]], c
        for (_, _, d), (_, wd) in zip(lst, want[c]):
            assert math.isclose(d, wd, rel_tol=1e-9, abs_tol=1e-9)


def test_equal_vectors_are_neighbours_and_unknown_id_fails(spark):
    matrix = spark.createDataFrame([(10, 1, 5.0), (20, 1, 5.0), (30, 2, 3.0)],
                                   "customer_id bigint, product_id bigint, rating double")
    got = {r.customer_id: r.neighbor_id for r in rec.similar_customers(matrix, k=1).collect()}
    assert got[10] == 20 and got[20] == 10
    active = spark.createDataFrame([(1, 10, 1, "a", 5)], "review_id bigint, customer_id bigint, product_id bigint, name string, rating int")
    with pytest.raises(rec.UnknownCustomer):
        rec.recommend_products(active, matrix, 0)


def test_metric_choice_changes_neighbour(spark):
    matrix = spark.createDataFrame([(1, 1, 1.0), (2, 1, 5.0), (3, 2, 1.0)],
                                   "customer_id bigint, product_id bigint, rating double")
    cos = {r.customer_id: r.neighbor_id for r in rec.similar_customers(matrix, k=1).collect()}
    euc = {r.customer_id: r.neighbor_id for r in rec.similar_customers(matrix, k=1, metric="euclidean").collect()}
    assert cos[1] == 2 and euc[1] == 3


def test_votes_count_rows_and_skip_seen_names(spark):
    active = spark.createDataFrame(
        [(1, 1, 100, "A", 1), (2, 2, 100, "A", 5), (3, 2, 101, "B", 4), (4, 2, 102, "C", 3),
         (5, 3, 101, "B", 5), (6, 3, 103, "D", 4)],
        "review_id bigint, customer_id bigint, product_id bigint, name string, rating int")
    neighbors = spark.createDataFrame([(1, 1, 2, 0.1), (1, 2, 3, 0.2)],
                                      "customer_id bigint, rank int, neighbor_id bigint, distance double")
    rows = [tuple(r) for r in rec.recommend_all(active, neighbors).orderBy("rank").collect()]
    assert rows == [(1, 1, "B", 2), (1, 2, "D", 1)]


def test_index_reload_gives_same_recommendations(spark, sf001, scratch_dir):
    paths = recommend_jobs.build_recommender_index(spark, sf001, scratch_dir + "/idx")
    saved = recommend_jobs.load_recommender_index(spark, scratch_dir + "/idx")
    active = recommend_jobs.active_reviews(spark, sf001)
    matrix = recommend_jobs.rating_matrix(spark, sf001)
    fresh = rec.recommend_all(active, rec.similar_customers(matrix, k=10), n_neighbors=3)
    reloaded = rec.recommend_all(saved["active_reviews"], saved["neighbors"], n_neighbors=3)
    assert sorted(map(tuple, fresh.collect())) == sorted(map(tuple, reloaded.collect()))
    assert set(paths) == {"active_reviews", "rating_matrix", "neighbors"}


def test_rating_pivot_round_trip(spark, sf01, scratch_dir):
    back = recommend_jobs.read_rating_pivot(spark, sf01, target=scratch_dir + "/pivot")
    matrix = recommend_jobs.rating_matrix(spark, sf01)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, matrix.collect()))


def test_approximate_neighbours_recall_and_exact_distances(spark, sf01):
    matrix = recommend_jobs.rating_matrix(spark, sf01)
    exact = {}
    for r in rec.similar_customers(matrix, k=10).collect():
        exact.setdefault(r.customer_id, []).append(r.distance)
    approx = {}
    for r in rec.similar_customers_approx(matrix, k=10).collect():
        approx.setdefault(r.customer_id, []).append((r.rank, r.neighbor_id, r.distance))
    rows = [tuple(r) for r in matrix.collect()]
    truth = brute_force(rows, 10 ** 6, "cosine")
    recalls = []
    for c, ds in exact.items():
        kth = round(max(ds), 9)
        got = approx.get(c, [])
        assert len(got) >= min(5, len(ds))
        true_d = dict(truth[c])
        for _, nb, d in got:
            assert nb != c and math.isclose(d, true_d[nb], abs_tol=1e-9)
        recalls.append(min(len(ds), sum(1 for _, _, d in got if round(d, 9) <= kth)) / len(ds))
    assert sum(recalls) / len(recalls) >= 0.9


def full_tile(customers: int = 2048, items: int = 60, catalogue: int = 2000) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    rows = [{"key": c, "items": np.sort(rng.choice(catalogue, items, replace=False)), "vals": rng.integers(1, 6, items).astype(float),
             "role": c // customers, "symmetric": True, "tile_lo": 0, "tile_hi": 1} for c in range(2 * customers)]
    return pd.DataFrame(rows).assign(sq_norm=[float(r["vals"] @ r["vals"]) for r in rows])


def test_wide_ratings_are_exchanged_as_lists(spark):
    """Only the last step makes a column per product, whose order the caller may choose; other products are left out."""
    matrix = spark.createDataFrame([(2, 30, 4.5), (1, 10, 3.0), (1, 20, 5.0), (3, 99, 1.0)], "customer_id bigint, product_id bigint, rating double")
    wide = rec.rating_pivot(matrix, [30, 10, 20])
    assert wide.columns == ["customer_id", "30", "10", "20"]
    assert [tuple(r) for r in wide.collect()] == [(1, "", "3.0", "5.0"), (2, "4.5", "", ""), (3, "", "", "")]
    assert [tuple(r) for r in rec.rating_pivot(matrix, fill=None).collect()] == [(1, 3.0, 5.0, None, None), (2, None, None, 4.5, None), (3, None, None, None, 1.0)]
    assert "pivotfirst" not in wide._jdf.queryExecution().toString()
