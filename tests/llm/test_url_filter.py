import math
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from loadbay.llm import queries, queries_sql, url_labels
from loadbay.llm.url_filter import (
    UrlRule,
    fit_url_model,
    extract_host,
    classify_urls,
    extract_path,
    url_features,
)
from tests.llm.corpus import assert_matches_sql, generate_prose, row_multiset, words

LABELLED_SCHEMA = "url string, blocked boolean"

# Maps each URL to its expected (host, path, rule). All URLs in this module are synthetic.
EXPECTED_URL_PARTS = {
    None: ("", "", None),
    "": ("", "", None),
    "example.net/en/": ("", "", None),
    "http://A.Example.NET/en/Page?x=/de/#y": (
        "a.example.net",
        "/en/Page",
        "example.net/en/",
    ),
    "http://example.net/english": ("example.net", "/english", "net/"),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net": ("example.net", "", None),
    "http://example.net?a=/b": ("example.net", "", None),
    "http://example.net:80/en/": ("example.net:80", "/en/", None),
    "ftp://ÉX.org/fr/a\nb://c": ("Éx.org", "/fr/a\nb://c", "org/fr/"),
    "://example.com/de/#": ("example.com", "/de/", "example.com/de/"),
    "http://long.com/" + "é" * 20_000: ("long.com", "/" + "é" * 20_000, None),
}


def generate_urls(seed):
    names = [word.strip(",.") for word in words(generate_prose(seed, 40))]
    templates = [
        ("{}-casino.com/", True),
        ("{}.org/cheap-pills", True),
        ("{}.com/", False),
        ("{}-news.org/story", False),
    ]
    return [
        ("https://" + template.format(name), blocked)
        for name, (template, blocked) in product(names, templates)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        [*generate_urls("train"), (None, True), ("http://a.com/", None)],
        LABELLED_SCHEMA,
    )


def test_held_out_accuracy(spark, labelled):
    classified_df = classify_urls(
        spark.createDataFrame(generate_urls("test"), LABELLED_SCHEMA),
        fit_url_model(labelled),
    )
    assert set(row_multiset(classified_df, "blocked", "verdict")) == {
        (True, "block"),
        (False, "allow"),
    }


def test_parses_edge_case_urls_and_matches_rules(spark):
    pages_df = spark.createDataFrame(
        [(url,) for url in [*EXPECTED_URL_PARTS, None]], "url string"
    ).withColumn("host", lit(7))
    classified_df = classify_urls(
        pages_df,
        fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA)),
        queries.URL_RULES,
    )
    rows = classified_df.collect()
    assert len(rows) == len(EXPECTED_URL_PARTS) + 1
    assert {
        row.url: (row.host, row.path, row.rule) for row in rows
    } == EXPECTED_URL_PARTS
    assert all(
        (row.verdict == "block") == (row.rule in ("net/", "example.com/de/"))
        for row in rows
    )
    assert (
        classify_urls(
            pages_df.limit(0), fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA))
        ).count()
        == 0
    )


def test_fit_converges_and_scores_match_logistic_function(spark):
    train_df = spark.createDataFrame(
        sorted(set(url_labels.generate_synthetic_urls(150))), LABELLED_SCHEMA
    )
    model = fit_url_model(train_df, buckets=64, penalty=1e-2)
    url = col("url")
    rows = (
        classify_urls(train_df, model)
        .withColumn("features", url_features(extract_host(url), extract_path(url), 64))
        .collect()
    )
    gradient = 1e-2 * np.array(model.weights)
    for row in rows:
        margin = model.bias + sum(
            model.weights[bucket] for bucket in row.features
        ) / math.sqrt(len(row.features))
        assert row.block_probability == pytest.approx(1 / (1 + math.exp(-margin)))
        gradient[row.features] += (
            (row.block_probability - row.blocked)
            / math.sqrt(len(row.features))
            / len(rows)
        )
    assert abs(gradient).max() < 1e-5


def test_seed_model_generalizes_to_unseen_hosts_paths_and_hard_negatives(spark):
    model = fit_url_model(url_labels.build_seed_labels(spark))
    train_hosts = {
        url.split("/")[2] for url, _ in url_labels.generate_synthetic_urls(9000)
    }
    held_out_rows = [
        row
        for row in url_labels.generate_synthetic_urls(3000, seed=1)
        if row[0].split("/")[2] not in train_hosts
    ]
    counts = row_multiset(
        classify_urls(spark.createDataFrame(held_out_rows, LABELLED_SCHEMA), model),
        "blocked",
        "verdict",
    )
    true_positives = counts[True, "block"]
    assert (
        true_positives / (true_positives + counts[False, "block"]) > 0.95
        and true_positives / (true_positives + counts[True, "allow"]) > 0.9
    )
    cases = [
        ("http://www.example.com/casino/poker/viagra-pills-xxx", True),
        ("http://megajackpot24.example.org/", True),
        ("http://downloads.example.com/", False),
        ("http://alphabets.example.org/", False),
        ("http://middlesex.example.org/salads/caterpillars", False),
    ]
    classified_df = classify_urls(spark.createDataFrame(cases, LABELLED_SCHEMA), model)
    assert [
        (row.url, row.verdict == "block") for row in classified_df.collect()
    ] == cases


def test_first_rule_takes_precedence_on_equal_length(spark, labelled):
    page_df = spark.createDataFrame([("http://a.example.org/xy",)], "url string")
    model = fit_url_model(labelled)
    rules = [UrlRule("block", "a.example.org"), UrlRule("allow", "example.org", "/xy")]
    assert [
        classify_urls(page_df, model, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def test_url_verdicts_query(spark, larger_sample_dir):
    result = queries.url_verdicts(spark, larger_sample_dir)
    assert_matches_sql(result, queries_sql.URL_PARTS_AND_RULES, larger_sample_dir)
    model_classified_rows = result.where("rule IS NULL").collect()
    assert {
        row.verdict
        for row in model_classified_rows
        if re.search("casino|pills|bets", row.host)
    } == {"block"}
    assert {row.verdict for row in model_classified_rows if "-" not in row.host} == {
        "allow"
    }
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Arrow" not in plan
