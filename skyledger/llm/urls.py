"""A URL filter in SQL functions only: explicit rules first, and boosted trees on lexical features for the rest."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.arrays import bind_once
from skyledger.llm.boosting import BoostedTrees, fit_trees
from skyledger.llm.columns import ascii_lower, null_to_empty, unpack_rows
from skyledger.operators.joins import salted_join, skew_safe_join
from skyledger.workspace import stored

SAMPLE_SIZE = 20_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# A suffix's own blocked share counts as much as that of all URLs once it has this many labels.
_SUFFIX_PRIOR = 20


def extract_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


class UrlModel(NamedTuple):
    """The trees, and per host ``suffix`` how many labelled URLs it has and how many of them are blocked."""

    trees: BoostedTrees | None
    suffixes: DataFrame
    blocked_share: float

    def with_features(self, urls: DataFrame) -> DataFrame:
        """Add the ``features`` of a never-null ``url``."""
        rows = skew_safe_join(
            urls.withColumn("suffix", _extract_host_suffix("url")),
            self.suffixes,
            ["suffix"],
            "left",
        )
        labelled = zeroifnull("suffix_urls")
        share = (zeroifnull("suffix_blocked") + _SUFFIX_PRIOR * self.blocked_share) / (
            labelled + _SUFFIX_PRIOR
        )
        return rows.select(
            *urls.columns,
            array(*_extract_lexical_features(col("url")), log1p(labelled), share).alias(
                "features"
            ),
        )


def fit_url_model(
    labelled: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    rounds: int = 10,
    depth: int = 3,
) -> UrlModel:
    """Learn from rows of ``url`` and a boolean ``blocked``; those with a null in either are skipped.

    The suffix statistics cover all rows, and the trees a pseudo-random ``sample_size`` of the distinct ones.
    """
    labelled = labelled.filter("url IS NOT NULL AND blocked IS NOT NULL").selectExpr(
        "url", "int(blocked) AS label"
    )
    counts = [F.count("*").alias("suffix_urls"), F.sum("label").alias("suffix_blocked")]
    suffixes = stored(
        labelled.groupBy(_extract_host_suffix("url").alias("suffix")).agg(*counts),
        "url-suffixes",
    )
    model = UrlModel(
        None,
        suffixes,
        suffixes.selectExpr("sum(suffix_blocked) / sum(suffix_urls)").first()[0] or 0.0,
    )
    sample = (
        labelled.distinct().orderBy(xxhash64("url"), "url", "label").limit(sample_size)
    )
    return model._replace(trees=fit_trees(model.with_features(sample), rounds, depth))


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the model's ``block_probability``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule with a null is ignored. It fits its host and
    all subdomains, if the URL's path starts with its own. The longest fitting rule decides, then that
    with the longer host, then block. Without one, a probability above 0.5 blocks. A null URL is judged
    as an empty one, and repeated rows stay.
    """
    url = null_to_empty("url")
    rows = pages.select(
        struct("*").alias("row"), url.alias("url"), extract_host(url).alias("host")
    )
    rows = rows.withColumn("path", extract_path("url"))
    ruled = salted_join(
        model.with_features(rows),
        _match_rules(rows, rules),
        ["host", "path"],
        "left",
        rows,
    )
    scored = ruled.withColumn("probability", model.trees.probability(col("features")))
    return unpack_rows(
        scored,
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce(
            "verdict", when(col("probability") > 0.5, "block").otherwise("allow")
        ),
        block_probability=col("probability"),
    )


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """``rule`` and ``verdict`` for each ``host`` and ``path`` that has one."""
    rules = rules.select(
        ascii_lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
    ).dropna()
    deepest = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    levels = sequence(lit(1), least(size("labels"), lit(deepest)))
    domains = transform(
        levels, lambda level: array_join(F.slice("labels", -level, level), ".")
    )
    places = rows.select("host", "path", split("host", r"\.").alias("labels"))
    places = places.select("host", "path", explode(domains).alias("domain"))
    rule = concat("domain", "prefix")
    strength = struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    return (
        skew_safe_join(places, rules, ["domain"])
        .filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(strength).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )


def _extract_host_suffix(url: str) -> Column:
    """The host's last label, without a port."""
    return substring_index(substring_index(extract_host(url), ".", -1), ":", 1)


def _extract_lexical_features(url: Column) -> list[Column]:
    host, path, query = (
        extract_host(url),
        extract_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def share(text: Column, pattern: str) -> Column:
        return count(text, pattern) / greatest(F.length(text), lit(1))

    features = [
        *map(F.length, (url, host, path, query)),
        count(host, r"\."),
        count(path, "/[^/]"),
        count(query, "[^&;]+"),
        count(host, "[-@:]"),
        share(url, "[0-9]"),
        share(host, "[0-9]"),
        share(host, "[aeiou]"),
        bind_once(url, _entropy),
        bind_once(host, _entropy),
    ]
    return [feature.cast("double") for feature in features]


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = greatest(F.length(text), lit(1))
    shares = transform(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lambda character: 1 - F.length(replace(text, character)) / length,
    )
    return aggregate(
        shares, lit(0.0), lambda total, share: total - zeroifnull(share * log2(share))
    )
