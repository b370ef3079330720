"""URL filtering by a hand-written rule list and by association rules mined from labelled URLs."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.session import ensure_checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCKED = "label:block"
# Rule and verdict; a rule is a host, which covers its subdomains, and the beginning of a path.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; empty for null or other text."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """The distinct host labels and path segments of a URL, without those that hold digits."""
    labels = F.transform(F.split(host_of(url), r"\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.transform(F.split(path_of(url), "/"), lambda t: F.concat(F.lit("path:"), t))
    return F.filter(F.array_distinct(F.concat(labels, segments)), lambda t: ~t.rlike("[0-9]|:$"))


def frequent_tokens(rows: DataFrame, share: float) -> list[list[str]]:
    """The tokens of at least ``share`` of all ``rows`` (``url``, ``tokens``); those always found together form one list.

    Tokens are together when they have equal counts and equal sums of the hashes of their URLs. As every row
    has few tokens, few tokens can reach the share, whatever the table's size.
    """
    found = rows.select(F.explode("tokens").alias("token"), F.xxhash64("url").cast("decimal(20,0)").alias("hash")).groupBy("token").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hash").alias("hashes")).where(F.col("n") >= share * rows.count())
    alike = found.groupBy("n", "hashes").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    return [r["tokens"] for r in alike.orderBy("n", "tokens").collect()]


def mine_rules(labelled: DataFrame, url_col: str = "url", blocked_col: str = "blocked", min_support: float = 0.002,
               min_confidence: float = 0.6, min_urls: int = 5) -> list[list[list[str]]]:
    """Token combinations that mark a URL as blocked, mined with FP-growth.

    ``blocked`` says whether a URL is bad; rows with a null in either column are left out. A rule needs
    ``min_urls`` blocked URLs, ``min_support`` (share of all labelled URLs) and ``min_confidence``; rules
    implied by a shorter one go. Tokens that always occur together are mined as one item, since their
    combinations would double with every further token. So a rule is a list of token lists, rarest first,
    and asks for a token of each list.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    rows = labelled.where(F.col(url_col).isNotNull() & F.col(blocked_col).isNotNull()).select(
        F.col(url_col).alias("url"), url_tokens(F.col(url_col)).alias("tokens"), F.col(blocked_col).alias("blocked")).checkpoint()
    count = rows.count()
    share = max(min_support, min_urls / max(count, 1))
    groups = {tokens[0]: tokens for tokens in frequent_tokens(rows, share)} if share <= 1 else {}
    if not groups:
        return []
    items = F.array_intersect("tokens", F.lit(list(groups)))
    model = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(
        rows.select(F.when(F.col("blocked"), F.array_append(items, F.lit(BLOCKED))).otherwise(items).alias("items")))
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select("antecedent").checkpoint()
    sizes = [r[0] for r in rules.select(F.size("antecedent").alias("size")).distinct().orderBy("size").collect()]
    order = {token: place for place, token in enumerate(groups)}
    kept: list[list[list[str]]] = []
    # Short rules first: a longer one that holds a kept rule never leaves the executors.
    for size in sizes:
        found = rules.where((F.size("antecedent") == size) & ~matches_rules(F.col("antecedent"), kept)).collect()
        kept += [[groups[t] for t in sorted(rule, key=order.get)] for rule in sorted(sorted(r["antecedent"]) for r in found)]
    return kept


def matches_rules(tokens: Column, rules: list[list[list[str]]]) -> Column:
    """Whether some rule finds a token of each of its lists, looked up by the tokens of its first list."""
    if not rules:
        return F.lit(False)
    posted: dict[str, list[list[list[str]]]] = {}
    for rule in rules:
        for token in rule[0]:
            posted.setdefault(token, []).append(rule[1:])
    index = F.create_map(*[c for token, found in posted.items() for c in (F.lit(token), F.array(*[
        F.array(*[F.array(*map(F.lit, alike)) for alike in rest]).cast("array<array<string>>") for rest in found]))])
    fits = lambda rest: F.forall(rest, lambda alike: F.arrays_overlap(alike, tokens))
    return F.exists(tokens, lambda t: F.coalesce(F.exists(F.try_element_at(index, t), fits), F.lit(False)))


def judge_urls(pages: DataFrame, mined: list[list[list[str]]], rules: dict[str, str] | None = None, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule of the list decides. Where none fits, ``rule`` is null and the URL is blocked
    if a mined rule matches its tokens, else allowed; so are null URLs and text that is no URL.
    """
    rules = RULES if rules is None else rules
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    out = pages.withColumns({"host": host, "path": path})
    fits, verdicts = [], []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        here = F.concat(F.lit("."), F.col("host")).endswith("." + name) & F.col("path").startswith("/" + start)
        fits.append(F.when(here, F.lit(rule)))
        verdicts.append(F.when(here, F.lit(rules[rule])))
    method = F.when(matches_rules(url_tokens(F.col(url_col)), mined), "block").otherwise("allow")
    return out.withColumns({"rule": F.coalesce(*fits, F.lit(None).cast("string")), "verdict": F.coalesce(*verdicts, method)})
