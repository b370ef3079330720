"""playlytics: Spark-native analytics for game catalogs, player libraries and reviews.

The package turns raw crawled store data (a game catalog, player libraries with
playtime, player reviews and the raw dump lines they came from) into typed
tables, labels review sentiment with a lexicon, answers genre, player and
recommendation questions, profiles distributions and recommends similar games
by TF-IDF cosine similarity. Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
