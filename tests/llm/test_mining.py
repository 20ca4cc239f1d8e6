"""Phrases, quality rules, hard negatives and the odd cases of the other corpus
operators against plain Python.  All texts and vectors are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from cohortspark.llm import decontamination, hard_negatives, language, licenses, near_duplicates, packing
from cohortspark.llm import phrases, quality, quality_rules, vector_blocks, vector_search

DOCS = "doc_id long, text string, lang string"


def made_texts(seed=5, n=120):
    """Texts of few words with set phrases, breaks, repeats and odd spaces."""
    rng = random.Random(seed)
    parts = ["red", "Green", "blue", "sky", "é", "a\x00b", "a\x01b", "new york city", "new york", "as soon as possible"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(rng.randint(0, 60))) for _ in range(n)]
    return texts + [None, "", " \n ", texts[0], texts[0]]


def test_phrases_equal_full_counts(spark):
    texts = made_texts()
    rows = [(i, text, random.Random(i).choice(["en", None, "a long language name"])) for i, text in enumerate(texts)]
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i:i + n])) for n in range(1, 5) for i in range(len(words) - n + 1))
    least = 7
    expected = defaultdict(list)
    for (lang, words), a in counts.items():
        longer = [c for (other, w), c in counts.items() if other == lang and c >= least and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w) - len(words) + 1))]
        if len(words) > 1 and a >= least and not any(100 * c >= 80 * a for c in longer):
            cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            expected[lang].append((-score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    want = {(lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, found in expected.items() for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:20])}
    # Several tasks and few slots: shards differ, and phrases share slots.
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = phrases.collocations(phrases.counted_phrases(docs, least, shards=3, slots=1 << 19), most=20)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 20


def test_quality_rules(spark):
    rows = [(i, text, "x") for i, text in enumerate([*made_texts(), "a b c d e f a b c d e f a b c d e", "w " * 9, "# $ % &\n# $ % &\n" * 9])]
    ledger = quality_rules.rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, failed string"))
    found = {r["row"].doc_id: r for r in ledger.collect()}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) for j in range(5) if windows[tuple(words[k:k + 5])] > 1}
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert bool(r.failed & quality_rules.policy_mask(quality_rules.BASE)) == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    for r in quality_rules.ablation(ledger).collect():
        mask, bit = (quality_rules.policy_mask(x) for x in (quality_rules.POLICIES[r.policy], (r.rule,)))
        bits = [x.failed & mask for x in found.values()]
        assert (r.failed, r.only, r.kept) == (sum(b & bit > 0 for b in bits), bits.count(bit), bits.count(0))


def brute_negatives(rows, anchors, positives, negatives):
    out = []
    for a, la, va in anchors:
        ranked = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, label, v in rows if i != a)
        for p, pid, _ in [r for r in ranked if r[2] == la][:positives]:
            near = [r for r in ranked if r[2] != la and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out += [(a, pid, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 1 << 27])
def test_hard_negatives_and_matches_equal_brute_force(spark, scale):
    rng = random.Random(scale)
    rows = [(i, rng.randint(0, 2), [rng.randint(-9, 9) * scale for _ in range(rng.choice([5, 6]))]) for i in range(400)]
    rows += [(900, 1, [0] * 6), (901, 1, rows[3][2]), (902, 2, rows[3][2])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(4)
    anchors = [r for r in rows if r[0] % 20 == 0]
    found = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 20 = 0"), 3, 4)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, anchors, 3, 4)
    ranked = {a: sorted((-sum(x * y for x, y in zip(va, v)), i) for i, _, v in rows if i != a)[:5] for a, _, va in anchors}
    matches = vector_search.top_matches(vectors, vectors.where("vec_id % 20 = 0")).collect()
    assert sorted(map(tuple, matches)) == sorted((a, n + 1, i, -s) for a, best in ranked.items() for n, (s, i) in enumerate(best))


def test_queries_are_sent_in_bounded_blocks(spark):
    vectors = spark.createDataFrame([(i, [i, -i]) for i in range(5000)], "vec_id long, vector array<long>")
    blocks = list(vector_blocks.query_blocks(vectors, most=30_000))
    assert len(blocks) > 2 and sorted(i for b in blocks for i in b.ids) == list(range(5000))
    assert vector_search.top_matches(vectors, vectors.where("false")).count() == 0


def test_ordinary_text_names_no_licence(spark):
    texts = ["A study published by MIT Press", "released by Ruby in May", "data provided by JSON endpoints", "available under PHP 8", "It is licensed by the state."]
    real = {"released under the Ruby license": "ruby", "distributed freely under GPL v2": "gpl-2"}
    rows = [(i, text) for i, text in enumerate([*texts, *real])]
    found = {r.doc_id: r.labels for r in licenses.license_mentions(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(rows))] == [""] * len(texts) + list(real.values())


def test_bsd_clauses_of_one_licence_only(spark):
    start = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
             "1. keep this notice. ")
    end = "THIS SOFTWARE IS PROVIDED as is. "
    third, fourth = "Neither the name of the owner may be used. ", "All advertising materials must say so. "
    rows = [start + end + third, start + "word " * 350 + third + end + fourth, start + fourth + third + end]
    found = licenses.license_mentions(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == ["bsd-2-clause", "bsd-3-clause", "bsd-4-clause"]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, 7), (1, text, 7), (1, text, 8), (None, text, 9), (None, text + " more", 9), (2, "another text of its own here", 1), (3, None, 1), (3, None, 1)]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    assert kept.columns == ["doc_id", "text", "key"]
    assert sorted(Counter((r.text or "")[:7] for r in kept.collect()).items()) == [("", 2), ("another", 1), ("word0 w", 1)]


def test_large_ids_and_nameless_items(spark):
    large = 2**60 + 1
    docs = spark.createDataFrame([(large, "one two three four"), (None, "five")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in packing.packed_sequences(docs).collect()} == {large, None}
    items = spark.createDataFrame([(None, "two three"), ("b", "four")], "item_id string, text string")
    found = decontamination.marked(docs, items).where("text like 'one%'").first()
    assert (found.hits, found["items"]) == ([1, 2, 3], ["b"])


def test_languages_keep_rare_ones_and_long_words(spark):
    rng = random.Random(4)
    words = {"en": ["the", "house", "this", "thing"], "de": ["der", "schnee", "durch", "zwei"], "cy": ["llwy", "ddwr", "cwm", "bydd"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["en", "de"] * 300 + ["cy"] * 6)]
    model = language.fit_languages(spark.createDataFrame(rows, DOCS), most=50)
    assert sorted(model.languages) == ["cy", "de", "en"]
    long_word = "schneedurchzwei" * 300
    found = language.predicted_languages(spark.createDataFrame([(1, "llwy ddwr cwm", ""), (2, long_word, ""), (3, None, "")], DOCS), model)
    assert {r["row"].doc_id: r.lang_pred for r in found.collect()} == {1: "cy", 2: "de", 3: "und"}
    # Whole words: the sum over two halves is not the score of a long word.
    whole = language.word_scores([b"a" * 200], model)
    assert np.isfinite(whole).all()


def test_empty_tables(spark, tmp_path):
    tables = {"documents": "doc_id long, text string, lang string, source string, n_chars long", "labels": "doc_id long, quality int, toxic int",
              "benchmark": "item_id string, text string", "embeddings": "vec_id long, embedding array<float>, label int"}
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (quality.document_quality, language.document_languages, quality_rules.document_rules, phrases.document_phrases,
                  vector_search.embedding_neighbours, corpus_pipeline.run):
        assert query(spark, str(tmp_path)).count() == 0, query.__name__


def test_pipeline_keeps_clean_texts_once(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * spark.read.parquet(f"{sf001}/documents.parquet").count() < kept
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").count() == 0
