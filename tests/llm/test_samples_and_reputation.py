"""Which excerpts make a language's dictionary, and how hosts are rated, against plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from betaweave.llm import language_id, url_reputation
from betaweave.llm.url_reputation import Rule


def test_dictionaries_hold_the_texts_of_least_hash(spark):
    rows = [(f"text {i} {'x' * (i % 7)}", "ab"[i % 3 == 0]) for i in range(300)] + [("text 1 x", "a"), (None, "a"), ("none", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language_id.learn_dictionaries(docs, language_id.Sample(documents=20))
    hashed = docs.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", F.xxhash64("text").alias("order"), "text").collect()
    for lang, content in zip(found.languages, found.contents, strict=True):
        least = sorted((r.order, r.text) for r in hashed if r.lang == lang)[:20]
        assert content.decode() == "\n".join(sorted(text for _, text in least))


def test_readable_pages(spark):
    # Pages made up for the test.
    pages = {"<p>plain words here</p>": True, "<p>one*** two%%% three</p>": False, "<script>a***</script><!-- ### --><b>word</b>": True,
             "<p>cheap&amp;&amp;&amp; things</p>": False, "<STYLE>\np{}\n</STYLE>": None, "": None, None: None, " ".join(["word"] * 30) + "###": True}
    table = spark.createDataFrame([(html,) for html in pages], "html string")
    assert {r.html: r.good for r in table.select("html", url_reputation.readable(F.col("html")).alias("good")).collect()} == pages


def _posteriors(outcomes: list[tuple]) -> dict[str, tuple]:
    """Mean and deviation of each host under ``example`` suffixes of one label."""
    counts = defaultdict(lambda: [0, 0])
    for host, good in outcomes:
        counts[host][0] += good is True
        counts[host][1] += good is not None
    keys = {host: (host.split(".")[-1], ".".join(host.split(".")[-2:]), host) for host in counts}
    total = [sum(c[i] for c in counts.values()) for i in (0, 1)]
    prior = {(): (total[0] + 1) / (total[1] + 2)}
    for depth in (1, 2, 3):
        level = defaultdict(lambda: [0, 0])
        for host, (good, n) in counts.items():
            level[keys[host][:depth]][0] += good
            level[keys[host][:depth]][1] += n
        scatter = sum((good - n * prior[key[:-1]]) ** 2 - n * prior[key[:-1]] * (1 - prior[key[:-1]]) for key, (good, n) in level.items())
        room = sum((n - 1) * n * prior[key[:-1]] * (1 - prior[key[:-1]]) for key, (_, n) in level.items())
        strength = 1 / min(max(scatter / room if room else 0, 0.001), 0.999) - 1
        if depth < 3:
            prior |= {key: (good + strength * prior[key[:-1]]) / (n + strength) for key, (good, n) in level.items()}
    found = {}
    for (*parent, host), (good, n) in level.items():
        a, b = good + strength * prior[tuple(parent)], n - good + strength * (1 - prior[tuple(parent)])
        found[host] = (a / (a + b), math.sqrt(a * b / ((a + b) ** 2 * (a + b + 1))))
    return found


def test_posteriors_and_a_host_blocked_by_its_record_alone(spark):
    outcomes = [("junk.site.net", i > 36) for i in range(40)] + [("good.site.net", i > 2) for i in range(50)] + [("new.site.net", None)]
    outcomes += [(f"h{i % 9}.d{i % 4}.com", i % 11 > 0) for i in range(150)] + [("", False), ("single", True), ("a.b.org", False)]
    table = spark.createDataFrame([(i, host, good) for i, (host, good) in enumerate(outcomes)], "page_id long, host string, good boolean")
    expected = _posteriors(outcomes)
    found = {r.host: (r["mean"], r.deviation) for r in url_reputation.host_reputation(table).collect()}
    assert set(found) == set(expected)
    for host in expected:
        assert found[host] == pytest.approx(expected[host], rel=1e-9)

    pages = table.withColumn("url", F.concat(F.lit("http://"), "host", F.lit("/x")))
    verdicts = {(r.host, r.rule, r.verdict) for r in url_reputation.filter_urls(pages, [Rule("com", "/", "allow")], good=F.col("good")).collect()}
    assert {host for host, rule, verdict in verdicts if verdict == "block"} == {"junk.site.net"}
    assert all((rule == "com/") == host.endswith(".com") for host, rule, _ in verdicts)
    assert url_reputation.filter_urls(pages.limit(0), [], good=F.col("good")).count() == 0
