"""Near-duplicate vectors by product quantisation.

Unit vectors are dealt to coarse lists whose number grows with the table. What is left of a vector after its
list's centre (the residual) is stored as one code per subspace. A vector looks into its own list and into
those whose border is near. How near is measured: copies of sample vectors, moved to just within the limit,
must find each other in nearly all cases. In a list, table lookups give the distance to each code; with the code's own
error as margin no near pair is missed there, and only pairs that may be near get the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.components import connected_components
from playlytics.llm.sampling import hash_sample
from playlytics.session import ensure_checkpoint_dir

BLOCK = 2048
# Vectors a list holds on average, and the most centres of either level of lists.
LIST_ROWS = 256
MOST_CENTRES = 1024
# Share of moved copies that each level of lists must find.
FOUND = 0.999


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector is not null, holds finite numbers only and is not zero."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(
        "size(vector) > 0").where(whole).where(F.exists("vector", lambda x: x != 0))


def unit(vectors) -> np.ndarray:
    rows = np.array(list(vectors), np.float64)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def centres(rows: np.ndarray, count: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Cluster centres by Lloyd's algorithm; an empty cluster keeps its place."""
    found = rows[np.random.default_rng(seed).permutation(len(rows))[:count]].copy()
    for _ in range(rounds):
        nearest = squared(rows, found).argmin(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(found))
        found[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return found


def to_borders(rows: np.ndarray, middles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centre, and its distance to the border between that centre and every other."""
    far = squared(rows, middles)
    home = far.argmin(1)
    apart = np.sqrt(squared(middles, middles))[home]
    own = np.take_along_axis(far, home[:, None], 1)
    return home, np.where(apart > 0, (far - own) / np.maximum(2 * apart, 1e-12), 0.0)


class Quantiser:
    """Two levels of coarse centres and a codebook per subspace, learned from a sample of unit vectors.

    A list is a centre and a centre of what is left after it; small tables have one centre on the second level.
    """

    def __init__(self, sample: np.ndarray, lists: int, cosine: float, subspaces: int = 8, codes: int = 32):
        coarse = min(lists, MOST_CENTRES)
        self.coarse = centres(sample, coarse)
        home, _ = to_borders(sample, self.coarse)
        rest = sample - self.coarse[home]
        fine = min(-(-lists // coarse), MOST_CENTRES)
        self.fine = centres(rest, fine) if fine > 1 else np.zeros((1, sample.shape[1]))
        rest -= self.fine[squared(rest, self.fine).argmin(1)]
        self.cuts = np.array_split(np.arange(sample.shape[1]), min(subspaces, sample.shape[1]))
        self.books = [centres(rest[:, cut], codes) for cut in self.cuts]
        # Copies are moved the way sample vectors differ from each other, as far as the limit allows.
        random = np.random.default_rng(9)
        moves = sample[random.integers(len(sample), size=len(sample))] - sample[random.integers(len(sample), size=len(sample))]
        moves -= (moves * sample).sum(1, keepdims=True) * sample
        length = np.linalg.norm(moves, axis=1, keepdims=True)
        moved = np.where(length > 1e-9, cosine * sample + (1 - cosine ** 2) ** 0.5 * moves / np.maximum(length, 1e-9), sample)
        homes, _ = to_borders(moved, self.coarse)
        self.reach = self._reach(sample, moved, self.coarse), self._reach(sample - self.coarse[homes], moved - self.coarse[homes], self.fine)

    @staticmethod
    def _reach(rows: np.ndarray, moved: np.ndarray, middles: np.ndarray) -> float:
        """How far from a border vectors must look across it, so that one of a vector and its moved copy finds the other."""
        (home, border), (moved_home, moved_border) = to_borders(rows, middles), to_borders(moved, middles)
        there, back = np.take_along_axis(border, moved_home[:, None], 1), np.take_along_axis(moved_border, home[:, None], 1)
        return float(np.quantile(np.minimum(there, back), FOUND))

    def lists(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list; and as pairs of row and list, all lists that it looks into."""
        home, border = to_borders(rows, self.coarse)
        row, middle = np.nonzero(border <= self.reach[0])
        inner, border = to_borders(rows[row] - self.coarse[middle], self.fine)
        own = np.zeros(len(rows), np.int64)
        at_home = middle == home[row]
        own[row[at_home]] = (middle * len(self.fine) + inner)[at_home]
        at, deep = np.nonzero(border <= self.reach[1])
        return own, row[at], middle[at] * len(self.fine) + deep

    def centre(self, which: np.ndarray) -> np.ndarray:
        """Centres of lists by their numbers."""
        return self.coarse[which // len(self.fine)] + self.fine[which % len(self.fine)]

    def encode(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code per subspace for each row of its own list, and their error."""
        rest = rows - self.centre(own)
        far = [squared(rest[:, cut], book) for cut, book in zip(self.cuts, self.books)]
        return np.stack([f.argmin(1) for f in far], 1).astype(np.uint8), np.sqrt(sum(f.min(1) for f in far))

    def may_be_near(self, rows: np.ndarray, which: int, codes: np.ndarray, error: np.ndarray, limit: float) -> np.ndarray:
        """Which pairs of ``rows`` and coded vectors of list ``which`` can be within ``limit``."""
        rest, total = rows - self.centre(np.array([which])), np.zeros((len(rows), len(codes)), np.float32)
        for place, (cut, book) in enumerate(zip(self.cuts, self.books)):
            total += squared(rest[:, cut], book).astype(np.float32)[:, codes[:, place]]
        return np.sqrt(total) <= limit + error + 1e-3


def _spanning(links: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a table of links, the smallest id that each row reaches."""
    top = np.iinfo(np.int64).max
    while True:
        near = np.minimum(right, np.where(links, left[:, None], top).min(0, initial=top))
        reach = np.minimum(left, np.where(links, near, top).min(1, initial=top))
        if (near == right).all() and (reach == left).all():
            return left, right
        left, right = reach, near


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95,
                           sample: int = 8192) -> DataFrame:
    """Link vectors whose cosine is ``cosine`` or more, compared in double precision.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (whether that is its own). Null, empty
    and zero vectors and those with null or non-finite components link with nothing; so do vectors of
    another length than the sample's commonest. Equal vectors link, and are compared as one. The quantiser is
    learned from ``sample`` rows chosen by a hash of their id; every row is indexed and compared. No pair below
    ``cosine`` is linked; of pairs just at the limit a few in a thousand may be missed, of closer ones far fewer.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    every = rows.select(F.col(id_col).cast("long").alias("id"))
    usable = usable_vectors(rows, id_col, vector_col)
    drawn = hash_sample(usable, sample, "id").toPandas()["vector"]
    if drawn.empty:
        return every.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(drawn.map(len).mode()[0])
    # Two hashes of 64 bits stand for a vector.
    usable = usable.where(F.size("vector") == size).withColumn("same", F.struct(F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), "vector").alias("two")))
    single = usable.groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")).checkpoint()
    sent = spark.sparkContext.broadcast(Quantiser(unit(drawn[drawn.map(len) == size]), -(-single.count() // LIST_ROWS), cosine))
    limit = float(np.sqrt(2 - 2 * cosine)) + 1e-9

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = sent.value
        for batch in batches:
            if len(batch):
                vectors = unit(batch["vector"])
                own, row, into = model.lists(vectors)
                codes, error = model.encode(vectors, own)
                yield pd.DataFrame({"id": batch["id"], "copies": batch["copies"], "vector": [v.tobytes() for v in vectors], "home": own,
                                    "probes": np.split(into, np.searchsorted(row, np.arange(1, len(batch)))),
                                    "codes": [c.tobytes() for c in codes], "error": error})

    dealt = single.select("id", "copies", "vector").mapInPandas(
        deal, "id long, copies long, vector binary, home long, probes array<long>, codes binary, error double").checkpoint()
    hosts = dealt.select("*", F.col("home").alias("list"), F.lit(False).alias("guest"))
    guests = dealt.select("id", "copies", "vector", "home", F.lit(None).alias("probes"), F.lit(None).alias("codes"), F.lit(None).alias("error"),
                          F.explode("probes").alias("list"), F.lit(True).alias("guest"))
    both = hosts.unionByName(guests)
    # A crowded list is compared in blocks, every block of guests with every block of hosts.
    blocks = dealt.select(F.col("home").alias("list"), F.lit(0).alias("guest")).unionAll(dealt.select(F.explode("probes"), F.lit(1))).groupBy("list").agg(
        F.ceil(F.count_if(F.col("guest") == 0) / BLOCK).cast("int").alias("hosts"), F.ceil(F.count_if(F.col("guest") == 1) / BLOCK).cast("int").alias("guests"))
    own = F.when(F.col("guest"), F.col("guests")).otherwise(F.col("hosts"))
    other = F.when(F.col("guest"), F.col("hosts")).otherwise(F.col("guests"))
    placed = both.join(blocks.where("hosts > 0"), "list").withColumn("block", F.pmod(F.xxhash64("id"), own).cast("int"))
    placed = placed.withColumn("across", F.explode(F.sequence(F.lit(0), other - 1))).select(
        *both.columns, F.when(F.col("guest"), F.col("block")).otherwise(F.col("across")).alias("one"),
        F.when(F.col("guest"), F.col("across")).otherwise(F.col("block")).alias("two"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        model, which, guest = sent.value, int(group["list"].iloc[0]), group["guest"].to_numpy()
        vectors = np.frombuffer(b"".join(group["vector"]), np.float64).reshape(len(group), -1)
        ids, home, copies = (group[name].to_numpy() for name in ("id", "home", "copies"))
        a, b, hosts = vectors[guest], vectors[~guest], group[~guest]
        links = np.zeros((len(a), len(b)), bool)
        if links.size:
            codes = np.frombuffer(b"".join(hosts["codes"]), np.uint8).reshape(len(b), -1)
            # A pair that meets in both lists, or twice in one, counts where the guest has the smaller id.
            homes, named = np.unique(home[guest], return_inverse=True)
            back = np.array([np.isin(homes, probes) for probes in hosts["probes"]])
            for low in range(0, len(a), 256):
                part = slice(low, low + 256)
                maybe = model.may_be_near(a[part], which, codes, hosts["error"].to_numpy(np.float64), limit)
                maybe &= np.where(back[:, named[part]].T, ids[guest][part, None] < ids[~guest][None, :], ids[guest][part, None] != ids[~guest][None, :])
                columns = np.flatnonzero(maybe.any(0))
                links[part, columns] = maybe[:, columns] & (a[part] @ b[columns].T >= cosine)
        left, right = _spanning(links, ids[guest], ids[~guest])
        return pd.DataFrame({"id": np.concatenate((ids[guest], ids[~guest])), "links": np.concatenate((links @ copies[~guest], copies[guest] @ links)),
                             "peer": np.concatenate((left, right))}).query("links > 0")

    found = placed.groupBy("list", "one", "two").applyInPandas(compare, "id long, links long, peer long").checkpoint()
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b"))).withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    # Only vectors with copies or links need their place looked up.
    linked = single.select("same", "id", "copies").join(counts, "id", "left").where("copies > 1 or links > 0").join(classes, "id", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "id").alias("component"))
    placed = usable.select("id", "same").join(linked, "same").select("id", "links", "component")
    component = F.coalesce("component", "id")
    return every.join(placed.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
