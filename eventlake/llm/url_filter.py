"""Allow or block web addresses: by the longest rule that fits, else by boosted trees.

The trees learn from labelled addresses how blocked ones read: their lengths,
depth, digits, entropy and parameters, and how often addresses with the same
host suffix or first folder are blocked. Everything runs as DataFrame
operations; no page content is read.

A null address, or one without ``://``, has an empty host and path. It fits no
rule, gives the trees nothing to judge and is allowed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, stored

BLOCK, ALLOW = "block", "allow"
SAMPLE = 50_000        # labelled addresses the trees learn from, about
SUFFIXES = 2_000       # most frequent suffixes whose share of blocked addresses is kept
PRIOR = 10             # addresses of average kind added to each suffix's count
TREES, DEPTH = 20, 4


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty where there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(ascii_lower(F.regexp_extract(after_scheme(url), "^[^/?#]*", 0)), F.lit(""))


def path_of(url: Column) -> Column:
    """From the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.org/en/``, and
    covers the host's subdomains. Rules become one expression, so this is for
    lists of up to some hundred; of equally long ones the first in order wins.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        on_host = (host == name) | host.endswith("." + name)
        fits = F.when(on_host & path.startswith(slash + start), rule).otherwise(fits)
    return fits


# -- features ---------------------------------------------------------------

def share_of(text: Column, pattern: str) -> Column:
    """Share of characters in ``text`` that match ``pattern``."""
    left = F.length(F.regexp_replace(text, pattern, ""))
    return F.coalesce(1 - F.try_divide(left, F.length(text)), F.lit(0.0))


def entropy(text: Column) -> Column:
    """Shannon entropy of the characters of ``text``, in bits."""
    size = F.length(text)
    bits = F.transform(F.array_distinct(F.split(text, "")), lambda c: (
        size - F.length(F.replace(text, c, F.lit("")))) / size)
    return F.when(size > 0, F.aggregate(bits, F.lit(0.0), lambda total, share: (
        total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)))).otherwise(0.0)


def suffixes(host: Column, path: Column) -> dict[str, Column]:
    """The parts whose share of blocked addresses is a feature, each with a mark of its kind."""
    return {"top": F.concat(F.lit("."), F.substring_index(host, ".", -1)),
            "site": F.concat(F.lit("@"), F.substring_index(host, ".", -2)),
            "folder": F.concat(F.lit("/"), F.split_part(path, F.lit("/"), F.lit(2)))}


def lexical(url: Column) -> dict[str, Column]:
    """What an address looks like, as numbers; 0 throughout for an empty one."""
    host, path = host_of(url), path_of(url)
    rest = F.coalesce(after_scheme(url), F.lit(""))
    count = {name: F.length(rest) - F.length(F.replace(rest, F.lit(mark), F.lit("")))
             for name, mark in (("slashes", "/"), ("parameters", "="), ("hyphens", "-"))}
    return {"length": F.length(rest), "host_length": F.length(host), "path_length": F.length(path),
            "labels": F.size(F.split(host, r"\.")), **count,
            "host_digits": share_of(host, "[0-9]"), "digits": share_of(rest, "[0-9]"),
            "host_entropy": entropy(host), "path_entropy": entropy(path)}


@dataclass
class UrlModel:
    """Boosted trees and the suffix shares they read; without trees every address is allowed."""

    trees: GBTClassificationModel | None
    shares: DataFrame | None
    average: float


def with_features(addresses: DataFrame, url: str, shares: DataFrame, average: float) -> DataFrame:
    """Add the vector column ``_features``; ``shares`` holds at most :data:`SUFFIXES` rows."""
    parts = suffixes(host_of(F.col(url)), path_of(F.col(url)))
    looks = lexical(F.col(url))
    found = addresses.select("*", *[c.cast("double").alias(f"_x_{n}") for n, c in looks.items()],
                             *[c.alias(f"_part_{n}") for n, c in parts.items()])
    for name in parts:
        known = F.broadcast(shares.select(F.col("part").alias(f"_part_{name}"),
                                          F.col("share").alias(f"_x_{name}")))
        found = found.join(known, f"_part_{name}", "left")
    names = [f"_x_{n}" for n in (*looks, *parts)]
    found = found.fillna(average, [f"_x_{n}" for n in parts])
    return (VectorAssembler(inputCols=names, outputCol="_features").transform(found)
            .drop(*names, *[f"_part_{n}" for n in parts]))


def fit(labelled: DataFrame, sample: int = SAMPLE) -> UrlModel:
    """Learn from ``labelled`` addresses (``url``, ``blocked`` boolean).

    Copies of an address count once, with the label most of them have; nulls
    are left out. About ``sample`` different addresses are used, picked by
    hash. If they are all of one kind, the model allows everything.
    """
    known = labelled.filter(F.col("url").isNotNull() & F.col("blocked").isNotNull())
    distinct = known.agg(F.approx_count_distinct("url")).first()[0]
    share = min(1.0, sample / max(distinct, 1))
    picked = known.filter(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share * 1_000_000)
    rows = stored(picked.groupBy("url").agg(
        (F.avg(F.col("blocked").cast("int")) > 0.5).cast("double").alias("_label")), "addresses")
    average, kinds = rows.agg(F.avg("_label"), F.count_distinct("_label")).first()
    if kinds < 2:
        return UrlModel(None, None, 0.0)
    parts = suffixes(host_of(F.col("url")), path_of(F.col("url")))
    shares = stored(
        rows.select(F.explode(F.array(*parts.values())).alias("part"), "_label")
        .groupBy("part").agg(F.count("*").alias("n"), F.sum("_label").alias("blocked"))
        .orderBy(F.desc("n"), "part").limit(SUFFIXES)
        .select("part", ((F.col("blocked") + PRIOR * average) / (F.col("n") + PRIOR)).alias("share")),
        "suffixes")
    trees = (GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_predicted",
                           maxIter=TREES, maxDepth=DEPTH, seed=7)
             .setProbabilityCol("_probability").setRawPredictionCol("_raw"))
    examples = with_features(rows, "url", shares, average).select("_features", "_label")
    return UrlModel(trees.fit(stored(examples, "address_features")), shares, average)


def block_score(addresses: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``score``: how likely ``url`` is to be blocked, 0 to 1; 0 without a host."""
    if model.trees is None:
        return addresses.withColumn("score", F.lit(0.0))
    scored = model.trees.transform(with_features(addresses, "url", model.shares, model.average))
    blocked = vector_to_array("_probability")[1]
    return (scored.withColumn("score", F.when(host_of(F.col("url")) != "", blocked).otherwise(0.0))
            .drop("_features", "_predicted", "_probability", "_raw"))


def judge(addresses: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` to rows with a ``url``.

    ``rules`` maps each rule to "block" or "allow". Columns of these names are
    replaced, all other columns and every row are kept, repeated rows too.
    """
    rows = addresses.drop("host", "path", "rule", "score", "verdict")
    url = F.col("url")
    scored = (block_score(rows, model).withColumn("host", host_of(url)).withColumn("path", path_of(url))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    listed = reduce(lambda when, rule: when.when(F.col("rule") == rule, rules[rule]), rules, F)
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce(listed, learned) if rules else learned)


def ruled_addresses(addresses: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The addresses that a rule decides, labelled by it: ``url`` and ``blocked``."""
    url = F.col("url")
    rule = matching_rule(host_of(url), path_of(url), rules)
    blocking = [r for r, verdict in rules.items() if verdict == BLOCK]
    return (addresses.select("url", rule.alias("rule")).filter("rule is not null")
            .select("url", F.col("rule").isin(blocking).alias("blocked")))
