"""Approximate and sampled reports against exact, brute-force answers."""

import math
from collections import Counter

from pyspark.sql import functions as F

from engagekit import queries
from engagekit.operators.sampling import bernoulli_sample
from engagekit.plans import activity as act
from engagekit.plans import cleaning
from engagekit.plans import posts as posts_plan
from engagekit.sources.exports import load_exports


def test_approx_distinct_actors_within_ten_percent(spark, small):
    got = {r.category: r for r in queries.approx_distinct_actors_by_category(spark, small).collect()}
    exact = (act.build_activity(load_exports(spark, small), keep_actor=True)
             .groupBy("category").agg(F.count(F.lit(1)).alias("events"),
                                      F.count_distinct("actor_id").alias("actors")).collect())
    assert len(got) == len(exact)
    for r in exact:
        assert got[r.category].events == r.events
        assert abs(got[r.category].approx_actors - r.actors) <= 0.1 * r.actors


def test_approx_distinct_posts_within_ten_percent(spark, small):
    got = {r.region: r for r in queries.approx_distinct_engaged_posts_by_region(spark, small).collect()}
    exact = (act.build_activity(load_exports(spark, small)).groupBy("region")
             .agg(F.sum("engagement_score").alias("s"), F.count_distinct("post_id").alias("p"))
             .collect())
    for r in exact:
        assert got[r.region].total_score == r.s
        assert abs(got[r.region].approx_posts - r.p) <= 0.1 * r.p


def test_quantiles_within_one_percent_of_rank(spark, small):
    raw = load_exports(spark, small)
    summary = posts_plan.post_engagement_summary(cleaning.clean_posts(raw.posts),
                                                 cleaning.clean_engagement(raw.engagement))
    got = {r.category: r for r in posts_plan.approx_post_score_quantiles(summary).collect()}
    scores = {}
    for r in summary.where("total_score > 0").select("category", "total_score").collect():
        scores.setdefault(r.category, []).append(r.total_score)
    for cat, values in scores.items():
        values.sort()
        n = len(values)
        assert got[cat].posts == n
        tol = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ideal = math.ceil(q * n)
            v = getattr(got[cat], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - ideal) for r in ranks) <= tol
        assert got[cat].p50 <= got[cat].p90 <= got[cat].p99


def test_sample_size_subset_and_repeatability(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    full = act.build_activity(load_exports(spark, root))
    n_all = full.count()
    first = queries.sampled_activity(spark, root)
    rows = first.collect()
    n = len(rows)
    assert abs(n - 0.01 * n_all) <= 5 * math.sqrt(0.0099 * n_all) + 1
    assert first.columns == act.ACTIVITY_COLUMNS
    # Every sampled row is an activity row, and no row appears more often
    # than it does in the activity table.
    available = Counter(tuple(r) for r in full.collect())
    taken = Counter(tuple(r) for r in rows)
    assert all(available[r] >= k for r, k in taken.items())
    again = bernoulli_sample(full.repartition(7), 0.01, seed=42)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
