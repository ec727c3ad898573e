"""Each corpus operator against a plain version, on small rows with odd ones among them.

All texts, URLs and conversations here are made up for the tests.
"""

import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (bpe, langid, license_scan, packing, preferences, simhash, spotsigs,
                            substrings, tokenizers, topk, url_rules)

from . import brute


def _texts():
    rng = random.Random(7)
    words = ["the", "sun", "of", "river", "stone", "a", "cloud", "is", "grün", "MIT", "License", "été"]
    passage = " ".join(rng.choice(words) + str(i) for i in range(60))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(25)]
    texts += [f"start {i} {passage} end {i}" for i in range(4)] + [passage, passage, "", " \n", "x"]
    texts += ["same " * 50, "y " * 9000, "Released under the MIT License.\nThe Apache\tLICENSE!",
              "<|endoftext|> \x1c\x00 ½ ΑΣ 日本 \U0001F600"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in _texts()] + [(900, None, None), (None, "no id here", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def test_repeated_passages(docs):
    rows = [(i, t) for i, t in _texts()]
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in substrings.remove_repeats(docs).collect()}
    assert {i: got[i] for i, _ in rows} == brute.without_repeats(rows)
    assert got[900] == (0, 0, "") and len(got) == len(rows) + 2


def test_simhash_components(docs):
    expected = brute.simhash_components([*_texts(), (900, None)])
    got = {r["doc_id"]: (r["fp"] % (1 << 64), r["component_id"])
           for r in simhash.near_duplicates(docs).where("doc_id is not null").collect()}
    assert got == expected
    kept = [r["doc_id"] for r in simhash.keep_one_of_each(docs.where("doc_id is not null")).collect()]
    assert sorted(kept) == sorted({c for _, c in expected.values()})


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = ["the river is cold", "a stone in the sun", "clouds over green hills", "nobody heard the bell"]
    for ids in ([None] * 4, [7] * 4, [None, 7, 7, None]):
        rows = spark.createDataFrame([*zip(ids, texts), (ids[0], texts[0])], "doc_id long, text string")
        kept = simhash.keep_one_of_each(rows).collect()
        assert sorted(map(str, kept)) == sorted(map(str, rows.distinct().collect()))


def test_fuzzy_hashing_finds_every_close_pair(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(64) for _ in range(60)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 4))) for b in base]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in base + near})
    found = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fp long"))
    expected = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:]
                if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert {tuple(r) for r in found.distinct().collect()} == expected and expected


def test_packing_places_every_piece_once(docs):
    placed = packing.pack_documents(docs, capacity=256).collect()
    assert {r["doc_id"] for r in placed} == {i for i, _ in _texts()} | {900, None}
    sequences, documents = {}, {}
    for r in placed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"]))
    for parts in [*sequences.values(), *([p[1:] for p in d] for d in documents.values())]:
        ends = 0
        for start, length in sorted(parts):
            assert start == ends
            ends += length
    assert max(sum(n for _, n in s) for s in sequences.values()) <= 256
    tokens = sum(r["length"] for r in placed)
    assert len(sequences) <= -(-tokens // 256) + 1


def test_packing_ends_when_no_two_pieces_fit_together(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    pieces = spark.range(50).selectExpr("id as doc_id", "0 as piece", "0L as start", "60L as length",
                                        "0L as ids_crc32")
    placed = packing.pack_pieces(pieces, capacity=100)
    assert placed.select("sequence_id").distinct().count() == placed.count() == 50


def test_very_long_runs_of_blanks_are_tokenized():
    content = tokenizers.tokenizer_json("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    for text in ("a " + "\n" * 700_000 + "b", "a  \n b <|endoftext|>"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert tokenizers.byte_ids(content, text).tolist() == ids


def test_local_search_finds_what_best_fit_misses():
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6]
    assert len(packing._best_fit(lengths, 60)) == 4 and len(packing.pack_lengths(lengths, 60)) == 3


def test_packing_is_close_to_the_fewest_sequences():
    rng, above = random.Random(1), 0
    for _ in range(300):
        capacity = rng.randint(20, 100)
        lengths = rng.choices(range(1, capacity // rng.randint(1, 2) + 1), k=rng.randint(3, 10))
        packed = packing.pack_lengths(lengths, capacity)
        assert sorted(x for b in packed for x in b) == sorted(lengths)
        assert max(map(sum, packed)) <= capacity
        above += len(packed) - brute.fewest_sequences(lengths, capacity)
    assert above <= 3


def test_packed_pieces_spell_their_documents(docs):
    content = tokenizers.tokenizer_json("byte_bpe_50k.json")
    library, texts = Tokenizer.from_str(content), dict(_texts())
    for r in packing.cut_documents(docs.where("doc_id < 900"), capacity=64).collect():
        ids = [*library.encode(texts[r["doc_id"]], add_special_tokens=False).ids, 0]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert len(part) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())


def test_automaton_equals_the_tokenizer_library(spark, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = docs.select("doc_id", "text", bpe.encode(spark, F.col("text")).alias("ids"))
    for r in encoded.withColumn("back", bpe.decode(spark, F.col("ids"))).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["back"] == library.decode(ids, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_library():
    content = tokenizers.tokenizer_json("word_bpe_49k.json")
    library, encoder = Tokenizer.from_str(content), bpe.word_encoder(content)
    codes = [i for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    for at in range(0, len(codes), 64):
        text = " ".join(f"a{chr(i)}b" for i in codes[at:at + 64])
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == ids


def test_merge_gadgets():
    automaton = bpe.MergeAutomaton([("a", "a"), ("b", "c"), ("aa", "bc"), ("a", "b")])
    assert automaton.path("aaa") == ["aa", "a"]
    assert automaton.path("aabc") == ["aabc"]
    assert automaton.path("abc") == ["a", "bc"]
    assert automaton.path("abab") == ["ab", "ab"]


def test_languages_and_mixtures(spark):
    rng = random.Random(5)
    words = {"en": "the of and water house that with".split(), "de": "der und wasser haus nicht mit".split()}
    rows = [(f"{lang} {i}", " ".join(rng.choices(w, k=40)), lang)
            for lang, w in words.items() for i in range(30)]
    known = spark.createDataFrame(rows, "name string, text string, lang string")
    model = langid.fit_languages(known)
    mixed = " ".join(rng.choices(words["en"], k=300) + rng.choices(words["de"], k=150))
    shares = model.proportions(mixed.encode())
    assert set(shares) == {"en", "de"} and 0.5 < shares["en"] < 0.8
    asked = spark.createDataFrame([("the house",), ("nicht mit",), (None,), ("12 !?",), ("",)], "text string")
    got = [r[0]["lang_pred"] for r in asked.select(langid.identify(asked, F.col("text"), model)).collect()]
    assert got == ["en", "de", "und", "und", "und"]
    nothing = langid.fit_languages(known.where("false"))
    assert asked.select(langid.identify(asked, F.col("text"), nothing)["score"]).distinct().collect() == [(0.0,)]


def test_copies_count_once_in_language_samples(spark):
    texts = [("en", "the house"), ("de", "das haus"), ("fr", "la maison"), ("es", "la casa"), ("it", "il cane")]
    once = spark.createDataFrame(texts, "lang string, text string")
    copied = spark.createDataFrame(texts * 50, "lang string, text string")
    for fit_texts in (1, 5):
        model = langid.fit_languages(copied, fit_texts)
        assert model.languages == ["de", "en", "es", "fr", "it"]
        assert np.array_equal(model.shares, langid.fit_languages(once).shares)
    many = spark.range(300).selectExpr("'en' as lang", "concat('text ', id) as text")
    assert langid.fit_languages(many, 0).languages == ["en"]


def test_texts_stay_where_no_language_is_known(spark):
    docs = spark.createDataFrame([("the house", None), ("日本", None), (None, None), ("12 !?", None), ("", None)],
                                 "text string, lang string")
    assert {r["text"] for r in langid.keep_identified(docs, docs).collect()} == {"the house", "日本"}


def test_kept_texts_carry_the_language_found(spark):
    known = [("the house and the garden of the king", "en"), ("das haus und der garten mit dem hund", "de")]
    model = spark.createDataFrame(known * 3, "text string, lang string")
    docs = spark.createDataFrame([(1, "the garden of the house", None), (2, "der hund und das haus", "en"),
                                  (3, "12 !?", "en"), (4, None, "de")], "doc_id long, text string, lang string")
    kept = langid.keep_identified(docs, model)
    assert kept.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in kept.collect()} == {(1, "en"), (2, "de")}


def test_a_common_seed_with_many_contexts(spark):
    phrase = " ".join(f"w{i}" for i in range(22))
    rows = [(i, " ".join([f"a{i}", f"b{i % 7}", phrase, f"c{i % 5}", f"d{i}"])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in substrings.remove_repeats(docs).collect()}
    assert got == brute.without_repeats(rows)


@pytest.mark.parametrize("rows", [20, 4])
def test_top_k(spark, monkeypatch, rows):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 6)
    monkeypatch.setattr(topk, "QUERY_ROWS", 2)
    monkeypatch.setattr(topk, "SCORES", 7)
    rng = np.random.default_rng(2)
    weights = {i: rng.integers(-2, 3, 5).tolist() for i in range(rows)}
    frame = spark.createDataFrame([*weights.items(), (0, weights[0]), (99, None), (None, [1])],
                                  "vec_id long, weights array<long>")
    got = topk.top_k(frame, frame.where("vec_id % 3 = 0 and vec_id < 99"), 5).collect()
    assert sorted(map(tuple, got)) == sorted(brute.top_k(weights, range(0, rows, 3), 5))
    assert topk.top_k(frame, frame.where("vec_id = 0").limit(1), 2).count() == 2  # most blocks have no query


def test_top_k_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_ROWS", 20)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    weights = {i: [i % 7 - 3, i % 5, i] for i in range(90)}
    frame = spark.createDataFrame(list(weights.items()), "vec_id long, weights array<long>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = topk.top_k(frame, frame.where("vec_id % 3 = 0"), 5).collect()
    finally:
        spark.conf.set(coalesce, "true")
    assert sorted(map(tuple, got)) == sorted(brute.top_k(weights, range(0, 90, 3), 5))


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"),
             ("b.a.org", "/", "allow"), ("com", "/de/1", "block")]
    urls = ["http://A.org/xy?q", "https://c.b.a.org/x", "http://org", "http://com/de/12#x", "com/de/1",
            None, "", "http://ba.org/x", "http://x.com?/de/1", "ftp://org/"]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == brute.judge(r["url"], rules)


def test_license_scan(docs):
    texts = dict(_texts())
    for r in license_scan.scan_licenses(docs.where("doc_id < 900")).collect():
        words, places = brute.phrase_places(texts[r["doc_id"]], license_scan.PHRASES)
        assert r["n_words"] == words and [tuple(p) for p in r["places"]] == places
        assert ("mit-notice" in r["labels"]) == ("Released" in texts[r["doc_id"]])


def test_decoding_skips_ids_without_a_label(spark):
    rows = spark.createDataFrame([([-1, 5, 10**9, 6],), ([],), (None,), ([5],), ([-7],)], "ids array<int>").coalesce(1)
    label = {i: t for t, i in json.loads(tokenizers.tokenizer_json("word_bpe_49k.json"))["model"]["vocab"].items()}
    back = [r[0] for r in rows.select(bpe.decode(spark, F.col("ids"))).collect()]
    assert back == [f"{label[5]} {label[6]}", "", "", label[5], ""]


def test_template_join_equals_plain_comparison(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(14)]
    templates = {" ".join(rng.sample(words, n)): f"t{n}" for n in (3, 5, 7, 9)}
    ends = [" "] * 12 + ["\n", "\r\n", "\n\n", ". "]
    texts = ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 30))) for _ in range(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = {r[0]: r[1] for r in rows.select(F.xxhash64("doc_id", "text"), "doc_id").collect()}
    got = {(keys[r["row_key"]], r["label"]): round(r["share"], 9)
           for r in license_scan.template_matches(rows, templates, 0.7).collect()}
    expected = {(i, label): round(share, 9) for i, text in enumerate(texts) for template, label in templates.items()
                if (share := brute.template_share(text, template)) >= 0.7}
    assert len(expected) > 50 and got == expected


def test_wrapped_license_texts(spark):
    mit = ["Permission is hereby granted, free of charge, to any person obtaining a copy",
           'of this software and associated documentation files (the "Software"), to deal',
           "in the Software without restriction."]
    bsd = ["Redistribution and use in source and binary forms, with or without",
           "modification, are permitted provided that the following conditions are met:"]
    texts = {"mit-text": "\n".join(mit), "bsd-text": "Some rights reserved.\r\n\r\n" + "\r\n".join(bsd),
             "bsd-text,mit-text": "\n".join(f" * {line}" for line in [*mit, "", *bsd]),
             "": f"{bsd[0]}\n\n{bsd[1]}",
             "cc-by-sa-4.0": "Licensed under CC BY-SA 4.0\nPhotos from NC State"}
    rows = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.scan_licenses(rows).collect()}
    assert [",".join(found[i]["labels"]) for i in range(5)] == list(texts)
    assert [found[i]["score"] for i in range(5)] == [1, 1, 1, 0, 1]


def test_spot_signatures(spark):
    rows = spark.createDataFrame([("The river is a cold stone in the sun of May",), (None,), ("",), ("stone",)], "t string")
    signed = rows.select("t", spotsigs.signatures(F.col("t")).alias("s")).collect()
    assert [len(r["s"]) for r in signed] == [3, 1, 1, 1] and signed[1]["s"] == signed[2]["s"]
    rng = random.Random(4)
    sets = {tuple(sorted(rng.sample(range(14), rng.randint(8, 12)))) for _ in range(40)}
    frame = spark.createDataFrame([(list(s),) for s in sets], "sigs array<int>")
    expected = sorted(round(len({*a} & {*b}) / len({*a} | {*b}), 9) for a in sets for b in sets
                      if a < b and len({*a} & {*b}) / len({*a} | {*b}) >= 0.8)
    assert sorted(round(r["likeness"], 9) for r in spotsigs.similar_sets(frame).collect()) == expected


def test_preference_turns(spark):
    schema = "pair_id long, turn int, role string, text string"
    won = spark.createDataFrame([(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, 1, "assistant", "good"),
                                 (2, 0, "user", None), (None, None, None, None)], schema)
    lost = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "bad <|user|>"),
                                  (2, 0, "user", None)], schema)
    got = {(r["pair_id"], r["part"], r["turn"]): r for r in preferences.format_preferences(won, lost).collect()}
    assert set(got) == {(1, "prompt", 0), (1, "chosen", 1), (1, "rejected", 1), (2, "prompt", 0),
                        (None, "chosen", None)}
    row = got[1, "rejected", 1]
    assert row["rendered"][row["loss_start"]:row["loss_end"]] == "bad < |user|><|end|>\n"
    assert got[1, "prompt", 0]["loss_end"] == 0


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert packing.pack_documents(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert license_scan.scan_licenses(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, weights array<long>")
    assert topk.top_k(vectors, vectors).count() == 0
