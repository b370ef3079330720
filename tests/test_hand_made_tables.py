"""The store's questions over tables small enough to answer by eye; all rows are made up for the test."""

import pytest

from playlytics.operators import cleaning
from playlytics.plans import playtime, reviews, similarity
from playlytics.sources.raw import GAME_CATALOG, USER_LIBRARIES

GAMES = """SELECT * FROM VALUES
  (10, 'iron front',    array('Action'),             array('Action', 'FPS'),  DATE'2000-11-01', '9.99'),
  (20, 'iron front ii', array('Action'),             array('Action', 'FPS'),  DATE'2004-11-16', '19.99'),
  (30, 'moss garden',   array('Indie', 'Adventure'), array('Indie', 'Co-op'), DATE'2012-05-01', 'Free To Play'),
  (40, 'goal rush',     array('Sports', 'Action'),   array('Sports'),         DATE'2012-09-09', '4.99'),
  (50, 'vapor',         array('Action'),             NULL,                    NULL,             NULL),
  (60, 'blank',         NULL,                        NULL,                    DATE'2015-01-01', '0.99')
  AS t(id, title, genres, tags, release_date, price)"""
ITEMS = """SELECT * FROM VALUES
  ('1', 10, 50), ('1', 30, 5), ('1', 40, 30), ('1', 999, 77), ('2', 10, 10), ('2', 20, 500), ('2', 40, 0),
  ('3', 50, 9000), ('owl', 40, 700)
  AS t(user_id, item_id, playtime_forever)"""
FACTS = f"""SELECT posted, title, sentiment_analysis, recommend, release_date, year(posted) AS posted_year
  FROM VALUES (10, DATE'2011-11-05', true, 2), (10, DATE'2011-07-15', true, 1), (20, DATE'2011-04-21', true, 2),
  (30, DATE'2011-06-02', true, 0), (40, DATE'2011-06-01', false, 0), (40, DATE'2012-03-03', false, 1),
  (999, DATE'2013-05-01', false, 0) AS r(item_id, posted, recommend, sentiment_analysis) JOIN ({GAMES}) g ON g.id = r.item_id"""


@pytest.fixture(scope="module")
def games(spark):
    return spark.sql(GAMES).selectExpr("cast(id as bigint) as id", "title", "genres", "tags", "release_date", "price", "cast(null as string) as developer")


@pytest.fixture(scope="module")
def items(spark):
    return spark.sql(ITEMS).selectExpr("user_id", "cast(item_id as bigint) as item_id", "cast(playtime_forever as bigint) as playtime_forever")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_peak_year_ignores_case_and_undated_games(games, items):
    assert rows(playtime.peak_year_for_genre_table(items, games, "action")) == [(2012, 730)]
    assert rows(playtime.peak_year_for_genre_table(items.where("user_id != 'owl'"), games, "action")) == [(2004, 500)]
    assert rows(playtime.peak_year_for_genre_table(items, games, "Racing")) == []


def test_top_player(games, items):
    found = playtime.top_player_for_genre_table(items, games, "Action").collect()
    assert "owl" in str(found) and "2012" in str(found) and "700" in str(found)
    numeric = str(playtime.top_player_for_genre_table(items.where("user_id != 'owl'"), games, "Action").collect())
    assert "'2'" in numeric and "2004" in numeric and "2012" not in numeric


def test_recommended_titles_of_a_year(spark):
    facts = spark.sql(FACTS)
    most = [(r.title, r[-1]) for r in reviews.most_recommended_table(facts, 2011).collect()]
    assert most == [("iron front", 2), ("iron front ii", 1)]
    least = [(r.title, r[-1]) for r in reviews.least_recommended_table(facts, 2011).collect()]
    assert least == [("goal rush", 1)]
    assert rows(reviews.least_recommended_table(facts, 2013)) == []


def test_sentiment_by_release_and_posted_year(spark):
    facts = spark.sql(FACTS)
    assert {r[-2]: r[-1] for r in reviews.sentiment_by_year_table(facts, 2012).collect()} == {"Negative": 2, "Neutral": 1}
    assert {r[-2]: r[-1] for r in reviews.sentiment_by_year_table(facts, 2012, "posted").collect()} == {"Neutral": 1}


def test_similar_games(games):
    found = {r.id: r.score for r in similarity.similar_items_table(games, 10).collect()}
    assert found == pytest.approx({20: 1.0, 50: 0.822653, 40: 0.233948, 30: 0.0, 60: 0.0}, abs=1e-6)


def test_unified_catalog_finds_ids_and_skips_blank_values(spark):
    def record(id=None, title=None, app_name=None, genres=None, tags=None, price=None, developer=None, url=None):
        return (id, title, app_name, genres, tags, ["s"], None, price, "p", developer, url, False)

    catalog = spark.createDataFrame([
        record("1", " Zed ", genres=["b"], price=" ", developer="d", url="x"), record("1", "ABLE", genres=[None, "z"], tags=[], price="5"),
        record(None, None, "Named", genres=[], developer=" ", url="http://store/app/2/reviews"), record("3", " ", None, ["g"], ["t"]),
        record("x4", "bad", genres=["g"], url="http://store/app/4/"), record(None, "no id", genres=["g"], url="http://store/"),
        ("5", "too few values", *[None] * 10),
    ], GAME_CATALOG)
    libraries = spark.createDataFrame([{"user_id": "u", "items": [
        {"item_id": i, "item_name": name, "playtime_forever": 1} for i, name in (("3", "Third "), ("6", "Six"), ("6", "FIVE"), ("?", "n"))]}],
        USER_LIBRARIES)
    reviews = spark.createDataFrame([(6,), (7,), (7,)], "item_id long")
    games, bad = cleaning.unified_catalog(catalog, libraries, reviews)
    assert sorted(tuple(r) for r in games.collect()) == [
        (1, "catalog", "able", [None, "z"], None, None, "5", "d"), (2, "catalog", "named", None, None, None, None, None),
        (3, "catalog", "third", ["g"], ["t"], None, None, None), (6, "library", "five", None, None, None, None, None),
        (7, "review", None, None, None, None, None, None)]
    assert sorted(r.title for r in bad.collect()) == ["bad", "no id"]
