"""The corpus operators on small made-up rows, odd ones included, against
brute-force versions, exact round trips or planted signals."""

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from cohortspark.llm import chat_format, decontamination, frame_codec, language, licenses, near_duplicates
from cohortspark.llm import packing, quality, token_files, toxicity, vector_search
from cohortspark.llm.tokens import vocabulary_path

DOCS = "doc_id long, text string, row string"
# Made up for the tests: null, empty, blank and repeated texts, long words.
ODD = [(1, None, "a"), (2, "", "b"), (3, " \n\t ", "c"), (4, "The cat sat <|endoftext|> on the mat!", "d"), (5, "The cat sat <|endoftext|> on the mat!", "e"),
       (6, "x" * 5000 + " é'll don't 12345 ß", "f"), (7, "word " * 9000, "g")]


def reference_ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_path())
    return {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text, _ in ODD}


def test_frame_codec_round_trip():
    rng = np.random.default_rng(1)
    for values in ([], [7], [0, 2**32 - 1], rng.integers(0, 50_000, 3000), np.where(rng.random(3000) < 0.05, 2**31, 3)):
        values = np.array(values, np.uint32)
        data, starts = frame_codec.encode(values)
        assert (frame_codec.decode(data, starts)[:len(values)] == values).all()


def test_token_files_hold_every_text(spark):
    want, start = reference_ids(), 0
    files = token_files.write_token_files(spark.createDataFrame(ODD, DOCS))
    for row in sorted(token_files.read_token_files(spark, files).collect()):
        ids = want[row.doc_id]
        assert (row.start, row.n_tokens, bytes(row.ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_packing_uses_every_id_once(spark):
    want = reference_ids()
    pieces = packing.packed_sequences(spark.createDataFrame(ODD, DOCS)).collect()
    for doc, ids in want.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == doc)
        assert b"".join(x[1] for x in own) == ids.tobytes()
    for _, run in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        run = list(run)
        total = sum(p.length for p in run)
        assert [p.offset for p in run] == [sum(q.length for q in run[:i]) for i in range(len(run))]
        assert total <= 4096 and total & (total - 1) == 0


def test_differencing_evens_windows():
    rng = random.Random(2)
    sizes = [rng.randint(1, 400) for _ in range(300)]
    windows = packing.differencing(sizes, 10)
    loads = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(300)) and max(loads) - min(loads) < 20


def test_benchmark_passages_are_cut(spark):
    docs = spark.createDataFrame([(1, "keep this: A b, c d! and that too", "x"), (2, "a b c d", "y"), (3, None, "z"), (4, "", "z"), (5, "b c d e f", "z")], DOCS)
    items = spark.createDataFrame([(9, "a b c d e"), (8, None), (7, ""), (6, "too")], "item_id long, text string")
    marks = {r.row.doc_id: (r.n_words, r.hits, r.items) for r in decontamination.marked(docs, items, 4).collect()}
    assert marks == {1: (9, [2, 3, 4, 5, 8], ["6", "9"]), 2: (4, [0, 1, 2, 3], ["9"]), 3: (0, [], []), 4: (0, [], []), 5: (5, [0, 1, 2, 3], ["9"])}
    kept = decontamination.decontaminated(docs, items, 4, most=0.6)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "keep this: ! and that ", 3: None, 4: ""}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "ONE two"]
    for _ in range(12):
        base = [str(rng.randrange(10**6)) for _ in range(60)]
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else set() for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_under_one_id(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, b + " end"), (4, c), (5, c), (5, ""), (6, d), (6, d), (7, None), (8, c), (8, b)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == sorted((i, {6: 6, 7: 7}.get(i, 1)) for i, _ in rows)


def test_rare_shingles_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    # Twenty sets that differ in one shingle each, every one a component of its own.
    rows = [(i, i, [*range(100, 130), i]) for i in range(20)]
    pairs = near_duplicates._rare_pairs(spark.createDataFrame(rows, "doc_id long, component long, shingles array<long>"), 80)
    assert sorted(map(tuple, pairs.collect())) == list(itertools.combinations(range(20), 2))


def test_license_mentions(spark):
    docs = spark.createDataFrame([
        (1, "Under the MIT License under the mit license. cc by nc", ""), (2, "SPDX-License-Identifier: GPL-3.0", ""),
        (3, None, ""), (4, "Licensed under CC BY-NC-SA 4.0", ""), (5, "no mention", "")], DOCS)
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in licenses.license_mentions(docs).collect()}
    assert found == {1: (11, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit"), 2: (6, 0, None, None, "", "gpl-3"), 3: (0, 0, None, None, "", ""),
                     4: (8, 1, 2, 2, "cc-by-nc", "cc-by-nc,cc-by-nc-sa"), 5: (2, 0, None, None, "", "")}


@pytest.fixture(scope="module")
def license_labels(spark):
    def labels(texts):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        return {texts[r.doc_id]: r.labels for r in licenses.license_mentions(docs).collect()}
    return labels


def test_license_headers_and_identifiers(license_labels):
    fsf = "redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Keep this notice."
    want = {
        fsf.format("General Public License", 3): "gpl-3", fsf.format("Lesser General Public License", 2.1): "lgpl-2.1", fsf.format("Affero General Public License", 3): "agpl-3",
        "GNU General Public License version 3": "gpl-3", "version 2 of the GNU General Public License": "gpl-2", "It uses the Mozilla Public License 2.0.": "mpl-2", "See the Apache License 2.0": "apache-2",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa",
        bsd + " License": "bsd-2-clause", bsd + " Neither the name of the holder may be used. License": "bsd-3-clause",
        "a general public of readers": "", "the artistic side of a license": ""}
    ids = {"MPL-2.0": "mpl-2", "EPL-2.0": "epl-2", "BSL-1.0": "boost-1", "OFL-1.1": "ofl-1.1", "GPL-2.0-or-later": "gpl-2", "LGPL-2.1-only": "lgpl-2.1", "Artistic-2.0": "artistic-2", "BSD-3-Clause": "bsd-3-clause", "Zlib": "zlib"}
    want |= {f"SPDX-License-Identifier: {name}": label for name, label in ids.items()}
    assert license_labels(list(want)) == want


def test_license_mentions_in_other_words(license_labels):
    want = {"released publicly under CC BY-SA 4.0": "cc-by-sa", "distributed freely under GPL v2": "gpl-2", "available now under CC0": "cc0-1", "published by": "",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit"}
    assert license_labels(list(want)) == want


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-50, 50, (300, 8))
    x[100:140] = x[100]  # equal vectors tie
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_matches(rows, rows.where("vec_id % 20 = 0"), 5).collect()}
    want = {}
    for q in range(0, 300, 20):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert found == want


def test_conversation_repair_is_cheapest():
    rng = random.Random(5)
    cost = lambda roles, out: sum(chat_format.COSTS[r][b, o] for r, b, o in zip(roles, [0, *out], out))
    for _ in range(50):
        roles = [rng.randrange(4) for _ in range(5)]
        assert cost(roles, chat_format.repaired(roles)) == min(cost(roles, p) for p in itertools.product((1, 2, 3), repeat=5))


@pytest.mark.parametrize("word, plain", [("1d10t", "idiot"), ("stuuupid", "stupid"), ("tr4sh", "trash")])
def test_disguised_words_are_restored(spark, word, plain):
    model = toxicity.character_model(spark.createDataFrame([("an idiot and stupid trash is here to stay",)] * 20, "text string"))
    assert toxicity.restored(word, model) == plain


def test_stretched_and_spaced_markers_are_found(spark):
    # Made up for the test: plain sentences, and insults in every fourth.
    rng = random.Random(6)
    nouns, insults = ["river", "garden", "letter", "window", "summer", "market"], ["idiot", "stupid", "loser", "moron"]
    texts = [" ".join(["you are a", *rng.sample(nouns, 3), "in the", *(rng.sample(insults, 2) if i % 4 == 0 else ["good", "book"])]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    markers = toxicity.fit_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int"))
    disguised = ["stuupid", "idiott", "mooron", "a l o s e r", "y o u i d i o t", "y o u   i  d  i  o  t", "you idi ot", "stu pid", "a lo-ser", "id1 0t", "a good book", "g o o d b o o k", "a go od bo ok"]
    found = toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(disguised)), "doc_id long, text string"), markers)
    assert {disguised[r.row.doc_id]: r.markers for r in found.collect()} == dict(zip(disguised, [1] * 10 + [0] * 3))


@pytest.mark.parametrize("query, label, modulus, rest", [
    (quality.document_quality, "quality", 5, 0), (toxicity.document_toxicity, "toxic", 3, 1)])
def test_held_out_accuracy(spark, sf01, query, label, modulus, rest):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(os.path.join(sf01, "labels.parquet")).collect()}
    rows = query(spark, sf01).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % modulus == rest) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in held) >= 0.93 * len(held)


def test_long_words_are_learnt_whole():
    text = "吾輩は猫である名前はまだ無いどこで生れたかとんと見当がつかぬ" * 3
    batch = pa.RecordBatch.from_pydict({"text": [text], "lang": ["ja"]})
    counts = next(language._count_words([batch])).to_pylist()
    assert sum(len(r["word"].lstrip()) * r["n"] for r in counts) == len(text.encode())


def test_languages_of_held_out_texts(spark, sf01):
    lang = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    held = [r for r in language.document_languages(spark, sf01).collect() if r.held_out]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) >= 0.98 * len(held)


def test_pipeline_keeps_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert docs.columns == columns and docs.count() >= 0.8 * n, name
        n = docs.count()
