"""Near-duplicate documents by an exact Jaccard self-join of their word n-gram sets.

The join is a prefix-filtered set join. Every set is ordered rare n-gram first; two sets that are
similar enough must share several n-grams within a short prefix of that order, so only prefixes are
shuffled. Pairs meeting on a prefix n-gram pass a length filter and a positional filter (how much
overlap the rest could still give), then must meet on as many prefix n-grams as their sizes demand.
What is left are small groups of look-alikes, whose whole sets are compared once per pair.

An n-gram that sits in the prefixes of more than ``HOT`` documents never yields pairs: its documents
join one group through a chain of single edges, and groups are compared in blocks of bounded size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.components import connected_components
from playlytics.llm.shingles import mix, shingle_sets
from playlytics.session import ensure_checkpoint_dir

# Occurrences are counted in a table of 2**COUNT_BITS hashed counters: it only orders n-grams by
# rarity, so shared counters cost some speed but never a link. An n-gram of more than ``HOT`` documents
# must stand out from the rare ones that share a counter, or frequent n-grams get into the prefixes.
COUNT_BITS = 22
# Membership bits that tell which sets are needed for the comparison; false hits are dropped by a join.
MEMBER_BITS = 23
CHUNKS = 8
HOT = 64
BLOCK = 512
# Documents must share one more prefix n-gram for every so many n-grams of the smaller set.
SHARED_STEP = 32
COLUMNS_AT_ONCE = 4096
POSTINGS_AT_ONCE = 4_000_000


def _node(found: np.ndarray) -> int:
    """Fingerprint of a whole n-gram set; documents with equal sets are one node of the join."""
    return int(mix(found).sum(dtype=np.uint64).astype(np.int64))


def _chunks(counts: np.ndarray) -> pd.DataFrame:
    """Counters above 0 in parts of the table: the steps from one to the next, then their values."""
    packed = []
    for part in np.split(counts, CHUNKS):
        used = np.flatnonzero(part)
        packed.append(zlib.compress(np.concatenate((np.diff(used, prepend=0), part[used])).astype(np.uint32).tobytes(), 1))
    return pd.DataFrame({"chunk": range(CHUNKS), "counts": packed})


def _add_chunks(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"], batch["counts"]):
                steps, values = np.split(np.frombuffer(zlib.decompress(counts), np.uint32), 2)
                total.setdefault(chunk, np.zeros(size // CHUNKS, np.int64))[np.cumsum(steps, dtype=np.int64)] += values
        for chunk, part in total.items():
            levels = np.minimum(np.round(6 * np.log2(1 + part)), 255).astype(np.uint8)
            yield pd.DataFrame({"chunk": [chunk], "levels": [levels.tobytes()]})
    return run


def _levels(chunks: DataFrame, size: int) -> np.ndarray:
    """Add up hashed counters on the executors and fetch them as one byte each (their logarithm)."""
    rows = chunks.repartition(CHUNKS, "chunk").mapInPandas(_add_chunks(size), "chunk int, levels binary").collect()
    out = np.zeros((CHUNKS, size // CHUNKS), np.uint8)
    for row in rows:
        out[row.chunk] = np.frombuffer(row.levels, np.uint8)
    return out.reshape(-1)


def _slot(values: np.ndarray, bits: int) -> np.ndarray:
    return (values >> np.uint64(64 - bits)).astype(np.int64)


def _describe(width: int):
    """Per document its set size and fingerprint; per task the hashed counts of its n-grams."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, seen = np.zeros(1 << COUNT_BITS, np.uint32), set()
        for batch in batches:
            sizes, nodes = [], []
            for found in shingle_sets(batch["text"], width):
                sizes.append(len(found))
                nodes.append(_node(found) if len(found) else None)
                if len(found) and nodes[-1] not in seen:
                    seen.add(nodes[-1])
                    np.add.at(counts, _slot(found, COUNT_BITS), 1)
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "node": pd.array(nodes, "Int64"),
                                "chunk": None, "counts": None})
        if counts.any():
            yield _chunks(counts).assign(id=None, n=None, node=None)
    return run


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values in a sorted array."""
    start = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return start, np.diff(np.append(start, len(keys)))


def _prefixes(width: int, percent: int, levels):
    """Postings of each set's rare-first prefix: n-gram, node, set size and position.

    Where one task already holds more than ``HOT`` nodes of an n-gram, it forwards only enough of them
    to mark the n-gram as hot and ties the others to the first by edges (size 0, the peer as n-gram).
    """
    def flush(kept: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        token, node, size, place = (np.concatenate(x) for x in zip(*kept))
        order = np.argsort(token, kind="stable")
        token, node, size, place = token[order], node[order], size[order], place[order]
        start, length = _runs(token)
        rank = np.arange(len(token)) - np.repeat(start, length)
        tied = rank > HOT
        first = np.repeat(node[start], length)
        out = pd.DataFrame({"token": np.where(tied, first, token.astype(np.int64)), "node": node,
                            "size": np.where(tied, 0, size), "place": np.where(tied, 0, place)})
        return out[~(tied & (out["token"] == node))].drop_duplicates() if tied.any() else out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, waiting, seen = [], 0, set()
        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                node = _node(found) if len(found) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = len(found)
                length = min(n, n + (-percent * n // 100) + _shared(n))
                rare = np.argsort(levels.value[_slot(found, COUNT_BITS)], kind="stable")[:length]
                kept.append((found[rare], np.full(length, node), np.full(length, n, np.int32),
                             np.arange(length, dtype=np.int32)))
                waiting += length
                if waiting > POSTINGS_AT_ONCE:
                    yield flush(kept)
                    kept, waiting = [], 0
        if kept:
            yield flush(kept)
    return run


def _shared(n):
    """Prefix n-grams that a set of ``n`` must have in common with any similar set of its size or larger."""
    return 1 + n // SHARED_STEP


def _meet(percent: int):
    """Node pairs that meet on prefix n-grams of one partition, with how often they meet and must meet."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b for b in batches if len(b)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        ties = rows[rows["size"] == 0]
        rows = rows[rows["size"] > 0]
        order = np.lexsort((rows["node"].to_numpy(), rows["token"].to_numpy()))
        token, node, size, place = (rows[c].to_numpy()[order] for c in ("token", "node", "size", "place"))
        # Copies of a text that several tasks read are one node.
        once = np.concatenate((np.ones(min(1, len(token)), bool), (token[1:] != token[:-1]) | (node[1:] != node[:-1])))
        token, node, size, place = token[once], node[once], size[once], place[once]
        start, length = _runs(token)
        found = [(ties["token"].to_numpy(), ties["node"].to_numpy(), np.zeros(len(ties), np.int64))]
        hot = length > HOT
        first = np.repeat(node[start[hot]], length[hot])
        member = np.repeat(hot, length)
        found.append((first, node[member], np.zeros(len(first), np.int64)))
        for n in np.unique(length[(length > 1) & ~hot]):
            at = start[length == n]
            for i in range(n - 1):
                for j in range(i + 1, n):
                    x, y = at + i, at + j
                    low, high = np.minimum(size[x], size[y]).astype(np.int64), np.maximum(size[x], size[y])
                    overlap = -(-percent * (low + high) // (100 + percent))
                    rest = np.minimum(size[x] - place[x], size[y] - place[y]) + np.minimum(place[x], place[y])
                    fits = (100 * low >= percent * high) & (rest >= overlap)
                    found.append((node[x][fits], node[y][fits], _shared(low[fits])))
        a, b, need = (np.concatenate(x) for x in zip(*found))
        pairs = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "need": need})
        pairs = pairs[pairs["a"] != pairs["b"]].groupby(["a", "b"], as_index=False, sort=False).agg(
            need=("need", "min"), met=("need", "size"))
        yield pairs
    return run


def _whole_sets(width: int, members):
    """The whole sets of the nodes that are in a group, as bytes."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            nodes, sets = [], []
            for found in shingle_sets(batch["text"], width):
                node = _node(found) if len(found) else None
                if node is None or node in seen or not members.value[_slot(mix(np.array([node]).astype(np.uint64)), MEMBER_BITS)[0]]:
                    continue
                seen.add(node)
                nodes.append(node)
                sets.append(found.tobytes())
            yield pd.DataFrame({"node": pd.Series(nodes, dtype="int64"), "grams": sets})
    return run


def _member_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(1 << MEMBER_BITS, np.uint8)
    for batch in batches:
        counts[_slot(mix(batch["node"].to_numpy().astype(np.uint64)), MEMBER_BITS)] = 1
    if counts.any():
        yield _chunks(counts)


def overlaps(left: list[np.ndarray], right: list[np.ndarray], maybe: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all left sets with all right sets, where ``maybe`` holds."""
    out = np.zeros(maybe.shape, np.float32)
    rows, columns = np.flatnonzero(maybe.any(1)), np.flatnonzero(maybe.any(0))
    if not len(rows):
        return out
    a, b = np.concatenate([left[i] for i in rows]), np.concatenate([right[i] for i in columns])
    shared = np.intersect1d(a, b)
    owner_a = np.repeat(np.arange(len(rows)), [len(left[i]) for i in rows])
    owner_b = np.repeat(np.arange(len(columns)), [len(right[i]) for i in columns])
    total = np.zeros((len(rows), len(columns)), np.float32)
    in_a, in_b = np.isin(a, shared), np.isin(b, shared)
    at_a, at_b = np.searchsorted(shared, a[in_a]), np.searchsorted(shared, b[in_b])
    owner_a, owner_b = owner_a[in_a], owner_b[in_b]
    for low in range(0, len(shared), COLUMNS_AT_ONCE):
        width = min(COLUMNS_AT_ONCE, len(shared) - low)
        one, two = np.zeros((len(rows), width), np.float32), np.zeros((len(columns), width), np.float32)
        here = (at_a >= low) & (at_a < low + width)
        one[owner_a[here], at_a[here] - low] = 1
        here = (at_b >= low) & (at_b < low + width)
        two[owner_b[here], at_b[here] - low] = 1
        total += one @ two.T
    out[np.ix_(rows, columns)] = total
    return out


def _spectrum(sets: list[np.ndarray], bins: int = 64) -> np.ndarray:
    return np.array([np.bincount(_slot(s, 6), minlength=bins) for s in sets])


def roots_of(links: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each index reaches."""
    root = np.arange(len(links))
    linked = links | np.eye(len(links), dtype=bool)
    while True:
        lower = np.where(linked, root[None, :], len(links)).min(1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _compare(percent: int):
    """Compare the sets of one group, or of two blocks of it: links of each node and one edge to its root."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        size = np.array([len(s) for s in sets])
        across = (group["low"] == group["high"]).to_numpy()[0]
        side = group["block"].to_numpy()
        allowed = ~np.eye(len(sets), dtype=bool) if across else side[:, None] != side[None, :]
        need = percent * (size[:, None] + size[None, :])
        allowed &= 100 * np.minimum(size[:, None], size[None, :]) >= percent * np.maximum(size[:, None], size[None, :])
        # Suffix filter: split all n-grams by the top bits of their hashes; no bin can share more than its smaller side.
        bins, bound = _spectrum(sets), np.zeros(allowed.shape, np.int64)
        for k in range(bins.shape[1]):
            bound += np.minimum(bins[:, None, k], bins[None, :, k])
        allowed &= (100 + percent) * bound >= need
        links = allowed & ((100 + percent) * np.round(overlaps(sets, sets, allowed)).astype(np.int64) >= need)
        copies = group["copies"].to_numpy()
        return pd.DataFrame({"node": group["node"], "links": links @ copies, "peer": group["node"].to_numpy()[roots_of(links)]})
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id, ``n_shingles`` (set size), ``component_id`` (the smallest id
    reachable by links, itself included) and ``n_links`` (other documents linked directly). Words are
    split at ASCII white space and lower-cased in A-Z; a text with fewer words than ``width`` is one
    shingle. Null, empty and blank texts have no shingles and link with nothing, not even each other.
    Repeated texts link with each other. Other columns of ``docs`` are not read; no rows give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = texts.mapInPandas(_describe(width), "id long, n long, node long, chunk int, counts binary").checkpoint()
    rows = described.where("chunk is null").select("id", "n", "node")
    levels = spark.sparkContext.broadcast(_levels(described.where("chunk is not null"), 1 << COUNT_BITS))

    postings = texts.select("text").mapInPandas(
        _prefixes(width, percent, levels), "token long, node long, size int, place int")
    met = postings.repartition("token").mapInPandas(_meet(percent), "a long, b long, need long, met long")
    candidates = met.groupBy("a", "b").agg(F.min("need").alias("need"), F.sum("met").alias("met")).where("met >= need")
    groups = connected_components(candidates.select("a", "b")).checkpoint()

    members = spark.sparkContext.broadcast(_levels(
        groups.select("node").mapInPandas(_member_counts, "chunk int, counts binary"), 1 << MEMBER_BITS) > 0)
    sets = texts.select("text").mapInPandas(_whole_sets(width, members), "node long, grams binary").dropDuplicates(["node"])
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.join(nodes, "node").join(sets, "node").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    compared = placed.select("component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                             "node", "copies", "grams").groupBy("component", "low", "high").applyInPandas(
        _compare(percent), "node long, links long, peer long").checkpoint()

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    found = nodes.join(classes, "node", "left").join(links, "node", "left").select(
        "node", "first_id", "copies", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    smallest = found.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = found.join(smallest, "component").where("copies > 1 or links > 0").select(
        "node", "component_id", (F.col("copies") - 1 + F.col("links")).alias("n_links"))
    return rows.join(found, "node", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
