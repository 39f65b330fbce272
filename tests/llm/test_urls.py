import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from rayfold.llm import queries, queries_sql, urls
from rayfold.runtime import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    generate_text,
    records,
    run_sql,
    table,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule).
EDGE_CASE_URLS = {
    None: ("", "", None),
    "example.net/de/": ("", "", None),
    "HTTP://WWW.Example.NET/en/Ä?x=/#y": (
        "www.example.net",
        "/en/Ä",
        "example.net/en/",
    ),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://example.net?/en/": ("example.net", "", None),
    "http://example.net:80/": ("example.net:80", "/", None),
    "http://magnet/": ("magnet", "/", None),
    "://É.org/fr/a\nb://c": ("É.org", "/fr/a\nb://c", "org/fr/"),
    "http://net/" + "a1" * 20_000: ("net", "/" + "a1" * 20_000, "net/"),
}


def generate_labelled_urls(seed, n_urls):
    """Yield (url, verdict) pairs in which spam is identifiable by lexical features or by domain suffix alone."""
    rng = random.Random(seed)
    for i in range(n_urls):
        name, page = generate_text(seed * n_urls + i, 2).split()
        yield [
            (f"https://{name}.example/{page}", "allow"),
            (f"https://{name}.example/{page}/{rng.randrange(99)}?page=2", "allow"),
            (
                f"https://{name}-{rng.getrandbits(40)}.example/{page}?a=1&b=2&ref=x",
                "block",
            ),
            (f"https://{name}.invalid/{page}", "block"),
        ][i % 4]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(1, 400),
        (None, "block"),
        ("https://a.example/", None),
    ]
    return urls.train_url_classifier(
        create_local_df(spark, rows, LABELLED_URL_SCHEMA), n_trees=3, max_examples=300
    )


def test_lexical_features(spark):
    url = "http://a-1.b.example/x/22.html?utm_source=z&k#frag&ment"
    features = urls.lexical_features(col("url"))
    df = create_local_df(spark, [(url,), (None,)], "url string")
    url_features, null_features = df.select(
        *(column.alias(name) for name, column in features.items())
    ).collect()
    entropy = -sum(
        n / len(url) * math.log2(n / len(url)) for n in Counter(url).values()
    )
    assert url_features == pytest.approx(
        (len(url), 13, 10, 3, 2, 1, 3 / len(url), 1 / 13, entropy, 2, 1)
    )
    assert set(null_features) == {0}


def test_held_out_accuracy(spark, classifier, any_size):
    scored = urls.score_urls(
        create_local_df(spark, generate_labelled_urls(2, 400), LABELLED_URL_SCHEMA),
        classifier,
    ).collect()
    assert len(scored) == 400
    assert (
        sum((row.block_score > 0.5) == (row.verdict == "block") for row in scored)
        >= 392
    )


def test_applies_rules_then_falls_back_to_classifier(spark, classifier):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, "https://tane.invalid/ri"),
        *[(20, "https://tane.example/ri")] * 2,
    ]
    pages = with_conflicting_columns(table(spark, "pages", rows))
    classified = urls.classify_urls(pages, queries.URL_RULES, classifier).collect()
    by_id = {row.page_id: row for row in classified}
    assert len(classified) == len(rows) and {row.verdict for row in classified} == {
        "allow",
        "block",
    }
    assert [by_id[page_id][1:4] for page_id in range(len(EDGE_CASE_URLS))] == list(
        EDGE_CASE_URLS.values()
    )
    assert [by_id[page_id].verdict for page_id in (2, 3, None, 20)] == [
        "allow",
        "block",
        "block",
        "allow",
    ]


def test_tie_breaking_for_equal_length_rules(spark):
    rules = [
        urls.Rule("block", "a.b", "/"),
        urls.Rule("allow", "a.b", "/"),
        urls.Rule("allow", "b", "/cd"),
    ]
    result = urls.apply_rules(table(spark, "pages", [(1, "http://a.b/cd")]), rules)
    assert records(result, "rule", "verdict") == [("a.b/", "block")]


@pytest.mark.parametrize(
    ("labelled", "verdict"),
    [([], "allow"), ([("http://a.example/", "block")], "block")],
)
def test_empty_or_single_class_labels(spark, labelled, verdict):
    constant_model = urls.train_url_classifier(
        create_local_df(spark, labelled, LABELLED_URL_SCHEMA)
    )
    assert records(
        urls.classify_urls(table(spark, "pages", [(1, "x")]), [], constant_model),
        "verdict",
    ) == [(verdict,)]


def test_empty_input(spark, classifier):
    assert urls.classify_urls(
        table(spark, "pages", []), queries.URL_RULES, classifier
    ).isEmpty()


def test_rule_verdicts_match_reference_sql(spark, study_dir):
    classified = queries.url_verdicts(spark, study_dir)
    rule_verdicts = classified.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_verdicts, run_sql(queries_sql.URL_RULE_VERDICTS, study_dir))
    assert all(
        (row.verdict == "block") == (row.block_score > 0.5)
        for row in classified.filter("rule IS NULL").collect()
    )
