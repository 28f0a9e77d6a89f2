"""All URLs in this module are synthetic test data."""

import random

import pytest
from pyspark.sql.functions import col, expr

from skyledger.llm.boosting import fit_trees
from skyledger.llm.urls import fit_url_model, classify_urls
from skyledger.operators.joins import BROADCAST_LIMIT_SETTING
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpus import with_conflicting_columns, words


def make_url_rules(spark, rows=()):
    return make_dataframe(spark, "host string, path string, verdict string", rows)


def make_labelled_urls(spark, seeds):
    def make_example(seed):
        rng, (site, *path) = random.Random(seed), words(seed, 3)
        blocked_urls = [
            f"http://{rng.getrandbits(64):x}.example/{path[0]}",
            f"https://{site}.example/go?"
            + "&".join(f"{name}=1" for name in words(seed, rng.randint(4, 7))),
            f"https://{site}.invalid/{'/'.join(path)}",
        ]
        allowed_url = f"https://{site}.example/{'/'.join(path)}" + rng.choice(
            ["", "?page=2", "/2024"]
        )
        return (
            (rng.choice(blocked_urls), True) if seed % 3 == 0 else (allowed_url, False)
        )

    return make_dataframe(
        spark, "url string, blocked boolean", map(make_example, seeds)
    )


def test_trees_learn_xor_feature_interaction(spark):
    grid_df = spark.range(900).selectExpr(
        "array(double(id % 30), double(id DIV 30)) AS features"
    )
    train_df = grid_df.withColumn(
        "label", expr("int((features[0] > 9) <> (features[1] > 19))")
    )
    predicted = (
        fit_trees(train_df, rounds=3, depth=2).probability(col("features")) > 0.5
    )
    assert train_df.filter(predicted.cast("int") != col("label")).isEmpty()


def test_classifies_held_out_urls_by_lexical_features_without_python_udfs(spark):
    model = fit_url_model(
        make_labelled_urls(spark, range(1000)), sample_size=600, rounds=4
    )
    classified_df = classify_urls(
        make_labelled_urls(spark, range(1000, 1500)), make_url_rules(spark), model
    )
    assert classified_df.filter("blocked <> (verdict = 'block')").count() <= 5
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_limit", ["1000000", "-1"])
def test_rule_matching_and_edge_cases(spark, configure, broadcast_limit):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    rules = [
        ("test", "/", "block"),
        ("Good.test", "/en/", "allow"),
        (None, "/", "block"),
    ]
    rules += [("tie.example", "", "allow"), ("tie.example", "", "block")]
    long_host = "a." * 50_000 + "test"
    cases = [
        (
            "http://WWW.good.test/en/X?q=/de/#top",
            "www.good.test",
            "/en/X",
            "good.test/en/",
            "allow",
        ),
        ("http://good.test/EN/", "good.test", "/EN/", "test/", "block"),
        ("http://nogood.test/en/", "nogood.test", "/en/", "test/", "block"),
        ("http://nogood.test/en/", "nogood.test", "/en/", "test/", "block"),
        ("http://good.test?next=http://a.test/", "good.test", "", None, "allow"),
        ("x://tie.example#/", "tie.example", "", "tie.example", "block"),
        ("://É.test:80/a\nb", "É.test:80", "/a\nb", None, "allow"),
        (f"http://{long_host}/", long_host, "/", "test/", "block"),
        ("good.test/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(spark, "url string", [case[:1] for case in cases])
    )
    untrained_model = fit_url_model(
        make_dataframe(
            spark,
            "url string, blocked boolean",
            [(None, True), ("http://a.test", None)],
        )
    )
    classified_df = classify_urls(
        pages_df, make_url_rules(spark, rules), untrained_model
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict", "suffix"),
        [(*c, "mine") for c in cases],
    )
    assert (
        to_sorted_rows(
            classify_urls(pages_df.limit(0), make_url_rules(spark), untrained_model)
        )
        == []
    )
