"""Properties: sums and shares, partition counts that change nothing, and plan shapes."""

from pyspark.sql import functions as F

from playlytics.plans import distributions, playtime, reviews, tables


def test_histograms_sum_to_inputs(spark, odd):
    items = tables.clean_items(spark, odd)
    played = items.where(F.col("playtime_forever") > 0).count()
    assert sum(r.n for r in distributions.playtime_histogram(spark, odd).collect()) == played
    games = tables.clean_games(spark, odd).dropna(how="any").count()
    assert sum(r.n for r in distributions.price_histogram(spark, odd).collect()) == games


def test_recommend_shares_sum_to_one(spark, odd):
    shares = [r.share for r in reviews.recommend_share(spark, odd).collect()]
    assert abs(sum(shares) - 1) < 1e-12


def test_partition_count_changes_nothing(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in playtime.top_player_all_genres(spark, odd).collect()))
            results.append(sorted(tuple(r) for r in reviews.most_recommended_all_years(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] and results[1] == results[3]


def test_genre_filter_reaches_library_entries(spark, sf001):
    plan = playtime.peak_year_for_genre(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    generate = plan.index("Generate")
    assert "LeftSemi" in plan[:generate], "the genre's game ids should cut entries before the aggregations"


def test_review_text_is_tokenized_once_per_plan(spark, sf001):
    for job in (reviews.sentiment_by_year, reviews.most_recommended, reviews.least_recommended_all_years,
                reviews.has_negative_reviews, reviews.sentiment_by_release_year_all):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("regexp_extract_all") == 1, job.__name__
