"""Web addresses: parts, rules, and what the trees learn from made-up labelled ones."""

import random

import pytest
from pyspark.sql import functions as F

from eventlake.llm import url_filter

RULES = {"net/": "block", "good.net/en/": "allow", "com/de/": "block"}
SCHEMA = "page_id long, url string, host int, verdict string"


def judged(spark, urls, model=url_filter.UrlModel(None, None, 0.0), rules=RULES):
    rows = spark.createDataFrame([(n, u, 1, "x") for n, u in enumerate(urls)], SCHEMA)
    return [tuple(r) for r in url_filter.judge(rows, rules, model).orderBy("page_id").select(
        "host", "path", "rule", "verdict").collect()]


@pytest.mark.parametrize("url, expected", [
    (None, ("", "", None, "allow")),
    ("", ("", "", None, "allow")),
    ("example.net/en/1", ("", "", None, "allow")),
    ("http://A.Example.NET/En?x=/y", ("a.example.net", "/En", "net/", "block")),
    ("http://net", ("net", "", None, "allow")),
    ("https://www.good.net/en/a#top", ("www.good.net", "/en/a", "good.net/en/", "allow")),
    ("https://verygood.net/en/a", ("verygood.net", "/en/a", "net/", "block")),
    ("x://b.com/de/1?u=http://c.net/", ("b.com", "/de/1", "com/de/", "block")),
    ("x://ÖB.com/\nde/", ("Öb.com", "/\nde/", None, "allow")),
    ("://?q", ("", "", None, "allow")),
])
def test_parts_and_longest_rule(spark, url, expected):
    assert judged(spark, [url]) == [expected]


def made_up(seed, blocked):
    """An invented address; blocked ones are long, full of digits and parameters."""
    rnd = random.Random(seed)
    name = "".join(rnd.choices("abcdefghij", k=7))
    if not blocked:
        return f"https://{name}.example/{rnd.choice(['news', 'wiki'])}/{name[:4]}"
    tail = "&".join(f"{rnd.choice('abc')}={rnd.randrange(10 ** 6)}" for _ in range(rnd.randint(2, 5)))
    return f"http://{name}-{rnd.randrange(10 ** 5)}.example/{rnd.choice(['news', 'go'])}/{rnd.randrange(999)}?{tail}"


def test_held_out_addresses_are_judged_right(spark):
    labelled = [(made_up(n, n % 3 == 0), n % 3 == 0) for n in range(300)]
    odd = [(None, True), ("http://x.example/", None), ("", False)] + labelled[:5]
    model = url_filter.fit(spark.createDataFrame(labelled + odd, "url string, blocked boolean"))
    verdicts = judged(spark, [made_up(n, n % 2 == 0) for n in range(1000, 1100)], model, {})
    right = [(v[3] == "block") == (n % 2 == 0) for n, v in enumerate(verdicts)]
    assert sum(right) >= 95
    assert judged(spark, [None, "no address"], model, {}) == [("", "", None, "allow")] * 2


def test_no_labels_or_one_kind_allow_everything(spark):
    for rows in ([], [("http://a.b/", True)]):
        model = url_filter.fit(spark.createDataFrame(rows, "url string, blocked boolean"))
        assert judged(spark, ["http://a.b/"], model, {}) == [("a.b", "/", None, "allow")]
    assert judged(spark, [], model) == []


def test_rules_label_the_addresses_they_decide(spark):
    rows = spark.createDataFrame([("http://a.net/",), ("http://good.net/en/",), ("http://a.org/",), (None,)],
                                 "url string")
    found = url_filter.ruled_addresses(rows, RULES).orderBy(F.col("url")).collect()
    assert [tuple(r) for r in found] == [("http://a.net/", True), ("http://good.net/en/", False)]


def test_everything_runs_in_the_jvm(spark):
    rows = spark.createDataFrame([(made_up(n, n % 2 == 0), n % 2 == 0) for n in range(40)],
                                 "url string, blocked boolean")
    plan = url_filter.judge(rows, RULES, url_filter.fit(rows))._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
