"""The comparison of sources against a plain version with whole numbers, on small made-up documents."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from mapextract.llm import source_audit


def plain_audit(rows, least_docs, most_terms):
    """Every group against every other, term by term."""
    n, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        n[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, d in docs[lang].items() if d >= least_docs]
        groups = {s: c for (of, s), c in n.items() if of == lang}
        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}
        whole = shares(sum(groups.values(), Counter()))
        p = {s: shares(c) for s, c in groups.items()}
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s]
            terms = [(whole[t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, _, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null fields, groups without words, letters beyond ASCII, and sources that few documents have."""
    random = np.random.default_rng(1)
    words = [f"{a}{b}" for a in "abcdefÉé" for b in ("X", "y", "zß", "λ", "_q", "1r")]
    text = lambda lean: " ".join(random.choice(words, 30, p=np.roll(np.geomspace(1, 0.01, 48), lean) / np.geomspace(1, 0.01, 48).sum()))
    out = [(text(i % 5), ("en", "de")[i % 2], f"s{i % 5}") for i in range(120)]
    out += [(None, "en", "s0"), ("", "en", "silent"), ("12 34", None, None), (text(0), None, "s1"), ("only here", "fr", "s0"), ("", "fr", None)]
    return out + [("aX aX", "en", "s3")] * 40


@pytest.mark.parametrize("tile", [256, 3])
def test_audit_equals_plain_version(spark, rows, tile):
    frame = spark.createDataFrame([(*r, 1, "z") for r in rows], "text STRING, lang STRING, source STRING, n INT, term STRING")
    got = source_audit.audit_sources(frame.repartition(4), least_docs=12, most_terms=7, slab_terms=10, tile_groups=tile).collect()
    expected = plain_audit(rows, 12, 7)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert source_audit.audit_sources(frame.where("false")).collect() == []


def test_distances_over_sparse_matrices():
    random = np.random.default_rng(4)
    for groups, others, terms, density in ((3, 5, 1, 1.0), (20, 9, 700, 0.02), (40, 40, 130, 0.5), (2, 2, 0, 0), (9, 1, 64, 0)):
        a, b = [random.integers(1, 10**6, (k, terms)) * (random.random((k, terms)) < density) for k in (groups, others)]
        totals = [m.sum(1) + 5 * max(terms, 1) for m in (a, b)]
        p, q = [[[1 + 10**9 * (int(c) + 5) // int(t) for c in row] for row, t in zip(m, ts)] for m, ts in zip((a, b), totals)]
        plain = [[sum(abs(x - y) for x, y in zip(r, s)) for s in q] for r in p]
        assert source_audit.distances(a, b, *totals).tolist() == plain


def test_shares_stay_exact_for_large_counts(spark):
    totals = [9 * 10**15 - 7, 10**12 + 39, 2 * 10**6 + 3]
    # The last count of each total leaves the greatest rest that a division by it can leave.
    pairs = [(c, t) for t in totals for c in (0, 3, t // 7, t - 5, pow(10**9, -1, t) * (t - 1) % t - 5)]
    exact = [1 + 10**9 * (c + 5) // t for c, t in pairs]
    counts, total = np.array(pairs).T
    assert source_audit.shares(counts, total).tolist() == exact
    frame = spark.createDataFrame(pairs, "n LONG, total LONG")
    assert [r[0] for r in frame.select(source_audit._share(frame["n"], frame["total"])).collect()] == exact
