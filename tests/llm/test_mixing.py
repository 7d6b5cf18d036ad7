"""The mix of sources against a plain loop, on small made-up documents."""

import re

import pytest

from mapextract.llm import mixing


def plain_targets(sizes: dict, weights, share, most):
    """Hand out the budget by weight, cap, and hand out the excess again until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in full]
        rest = budget - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in sizes}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents of made-up words: a hot source, one long document, null sources, ids and texts, and repeated rows."""
    rows = [(i, "w " * (i % 40), "hot" if i % 3 else f"s{i % 7}", 1, "x") for i in range(900)]
    rows += [(2000, "long word\tend " * 3000, "s1", 1, "x"), (2001, None, "s2", 1, "x"), (2002, "", "empty", 1, "x")]
    rows += [(None, f"a b {i}", None, 1, "x") for i in range(30)] + [(5, "same row", "é", 1, "x")] * 4 + [(6, "", "é", 1, "x")] * 2
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, size INT, part STRING").repartition(6)


def test_sources_meet_their_targets(spark, corpus):
    queue = mixing.queue_by_weight(corpus)
    got = mixing.words_taken(queue.withColumn("source", queue["document.source"])).collect()
    sizes = {}
    for row in corpus.collect():
        sizes[row["source"]] = sizes.get(row["source"], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
    targets = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    assert len(got) == corpus.count()
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in got)
    by_source = {r["source"]: r for r in queue.groupBy("document.source").agg({"words": "sum", "target": "max", "source_size": "max"}).collect()}
    assert {s: r["max(source_size)"] for s, r in by_source.items()} == sizes
    for source, target in targets.items():
        assert by_source[source]["max(target)"] == pytest.approx(target)
        assert abs(by_source[source]["sum(words)"] - target) <= 0.5
    again = mixing.words_taken(mixing.queue_by_weight(corpus.repartition(2))).collect()
    key = lambda r: [(r[c] is None, r[c]) for c in ("doc_id", "size", "taken")]
    assert sorted(map(key, got)) == sorted(map(key, again))


def test_the_mix_is_in_order_of_finish_and_ends_at_the_budget(corpus):
    rows = mixing.queue_by_weight(corpus).collect()
    finish = [r["finish"] for r in rows]
    assert finish == sorted(finish)
    # Nothing that finishes before a document that is left out is itself left out or cut.
    first_left_out = min(r["finish"] for r in rows if r["words"] < r["size"] and r["target"] < 2 * r["source_size"])
    assert all(r["words"] == r["size"] for r in rows if r["finish"] < first_left_out)
    assert sum(r["words"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows if r["copy"] == 0), abs=5)


def test_mix_of_nothing(corpus):
    assert mixing.words_taken(mixing.queue_by_weight(corpus.where("false"))).collect() == []
    assert {r["taken"] for r in mixing.words_taken(mixing.queue_by_weight(corpus.where("text = ''"))).collect()} == {0}
    everything = mixing.words_taken(mixing.queue_by_weight(corpus, share=3.0)).collect()
    assert all(r["taken"] == 2 * r["size"] for r in everything)
