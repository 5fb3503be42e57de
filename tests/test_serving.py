"""Answers from the saved recommender index, and how often it finds what customers like."""

import collections

from mercato.operators import recommend as rec
from mercato.plans import recommend_jobs

LOG = "review_id bigint, customer_id bigint, product_id bigint, name string, rating int"


def plain_answer(active, neighbors, customer, n_neighbors, n):
    """Names of the first neighbours' good reviews that the customer hasn't reviewed, most votes first."""
    seen = {r.name for r in active if r.customer_id == customer}
    near = {r.neighbor_id for r in neighbors if r.customer_id == customer and r.rank <= n_neighbors}
    votes = collections.Counter(r.name for r in active if r.customer_id in near and r.name is not None and (r.rating or 0) >= 4 and r.name not in seen)
    return sorted(votes.items(), key=lambda x: (-x[1], x[0]))[:n]


def test_requests_are_answered_from_the_saved_index(spark, sf01, scratch_dir, monkeypatch):
    found = recommend_jobs.serve_recommendations(spark, sf01, scratch_dir + "/index").collect()
    active, neighbors = (recommend_jobs.load_recommender_index(spark, scratch_dir + "/index")[x].collect() for x in ("active_reviews", "neighbors"))
    known = {r.customer_id for r in recommend_jobs.known_customers(spark, sf01).collect()}
    asked = {r[0] for r in spark.read.parquet(f"{sf01}/wishlists.parquet").select("customer_id").collect()}
    expected = []
    for customer in asked:
        names = plain_answer(active, neighbors, customer, 3, 3) if customer in known else []
        expected += [(customer, "recommended", k, *x) for k, x in enumerate(names, 1)] or [(customer, "none" if customer in known else "unknown", None, None, None)]
    key = lambda row: (row[0], row[2] or 0)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {"recommended", "unknown"} <= {row.status for row in found}

    def search(*_, **__):
        raise AssertionError("neighbours were searched while serving")

    monkeypatch.setattr(rec, "nearest_neighbors", search)
    assert recommend_jobs.serve_recommendations(spark, sf01, scratch_dir + "/index").count() == len(found)


def test_a_known_customer_without_names_and_a_null_one(spark):
    matrix = spark.createDataFrame([(1, 7, 5.0), (2, 7, 5.0)], "customer_id bigint, product_id bigint, rating double")
    active = spark.createDataFrame([(1, 1, 7, "A", 5), (2, 2, 7, "A", 5), (3, 2, 8, None, 5)], LOG)
    votes = rec.neighbor_votes(active, rec.similar_customers(matrix, k=1))
    requests = spark.createDataFrame([(1,), (1,), (9,), (None,)], "customer_id int")
    rows = rec.answer_requests(rec.serving_table(matrix, votes, 4), requests, 4).collect()
    assert {tuple(r) for r in rows} == {(1, "none", None, None, None), (9, "unknown", None, None, None), (None, "unknown", None, None, None)} and len(rows) == 3


def test_hit_rate_equals_ten_separate_runs(spark, sf01):
    found = [tuple(r) for r in recommend_jobs.recommender_hit_rate(spark, sf01).collect()]
    reviews = {r.id: r.review_date for r in spark.read.parquet(f"{sf01}/reviews.parquet").select("id", "review_date").collect()}
    active, latest = recommend_jobs.active_reviews(spark, sf01).collect(), {}
    for r in active:
        if (r.rating or 0) >= 4 and r.name is not None:
            latest[r.customer_id] = max(latest.get(r.customer_id, (reviews[r.review_id], r.review_id, r.name)), (reviews[r.review_id], r.review_id, r.name))
    left = [r for r in active if r.customer_id not in latest or r.name != latest[r.customer_id][2]]
    log = spark.createDataFrame(left, LOG)
    neighbors = rec.similar_customers(rec.rating_matrix(log), k=10).collect()
    for n, row in enumerate(found, 1):
        answers = {c: [name for name, _ in plain_answer(left, neighbors, c, n, 3)] for c in latest}
        hits = sum(latest[c][2] in names for c, names in answers.items())
        assert row[:4] == (n, len(latest), sum(map(bool, answers.values())), hits) and abs(row[4] - hits * 100 / len(latest)) <= 0.005 + 1e-9
    assert len(found) == 10


def test_hit_rate_of_an_empty_log(spark):
    empty = spark.createDataFrame([], LOG + ", review_date timestamp_ntz")
    hidden, left = rec.hide_latest_liked(empty)
    neighbors = spark.createDataFrame([], "customer_id bigint, rank int, neighbor_id bigint, distance double")
    rows = rec.hit_rates(rec.neighbor_votes(left, neighbors), hidden).collect()
    assert [tuple(r) for r in rows] == [(n, 0, 0, 0, None) for n in range(1, 11)]
