"""Laws of the jobs on generated votes, and the tolerances of the approximate queries.

All generated votes are made up for the tests.
"""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelstats.operators.monthly import monthly_ratings, user_month_totals_labeled
from reelstats.operators.windows import hopping_totals, popular_movies
from reelstats.plans import batch
from tests.oracle import sf_dir

BASE = dt.date(2022, 9, 25)

vote_rows = st.lists(
    st.tuples(
        st.integers(0, 3),
        st.integers(0, 4),
        st.one_of(st.none(), st.integers(0, 5)),
        st.integers(0, 20),
        st.booleans(),
    ),
    min_size=1,
    max_size=40,
)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_approx_unique_voters_within_ten_percent(spark):
    d = sf_dir("sf0.01")
    approx = batch.approx_unique_voters(spark, d)
    exact = batch.user_month_totals(spark, d).groupBy("movie_id", "year_month").agg(F.count("*").alias("exact"))
    joined = approx.join(exact, ["movie_id", "year_month"], "full_outer")
    assert joined.filter(F.col("exact").isNull() | F.col("approx_unique_voters").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("approx_unique_voters") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_approx_quantiles_within_tolerance(spark):
    d = sf_dir("sf0.01")
    q = {r.movie_id: (r.rating_p50, r.rating_p90) for r in batch.approx_rating_quantiles(spark, d).collect()}
    hist = batch.rating_distribution(spark, d).collect()
    per_movie: dict[int, Counter] = {}
    for r in hist:
        per_movie.setdefault(r.movie_id, Counter())[r.rating] = r.vote_count
    assert set(q) == set(per_movie)
    for movie, counts in per_movie.items():
        n = sum(counts.values())
        for quantile, v in zip((0.5, 0.9), q[movie]):
            below = sum(c for x, c in counts.items() if x < v)
            at_or_below = below + counts.get(v, 0)
            assert v in counts
            assert below <= (quantile + 0.01) * n and at_or_below >= (quantile - 0.01) * n
