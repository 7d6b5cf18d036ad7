"""The whole pipeline on a few made-up documents; the password in one of them is made up too."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in ("ka", "mo", "ri", "té") for b in ("na", "lu", "so", "pe") for c in ("x", "n", "st", "")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_clean_texts_pass_whole_and_others_are_dropped_or_masked(spark, tmp_path):
    item = " ".join(f"{w}7" for w in WORDS[:20])
    texts = {i: prose(i, 60 + i) for i in range(1, 31)}
    clean = dict(texts)
    texts |= {40: texts[3], 41: texts[3]}  # copies
    texts |= {42: "too short", 43: None}
    texts[44] = f"{prose(44, 50)} {item} {prose(45, 50)}"
    texts[46] = f"{prose(46, 50)} password=madeupmadeup1 {prose(47, 50)}"
    rows = [(i, t, "xx", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id LONG, text STRING").write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "start").collect():
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    wanted = clean | {46: texts[46].replace("password=madeupmadeup1", "[secret]")}
    assert pieces == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in wanted.items()}
