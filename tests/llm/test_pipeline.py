"""Each stage of the corpus pipeline decides what it should, and its decisions last; texts are made up."""

import random

import pytest

import corpus_pipeline


def _prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    rng = random.Random(9)
    english = [f"{a}{b}" for a in ("the", "house", "garden", "with", "water", "king") for b in ("", "s", "ing", "er")]
    german = [f"{a}{b}" for a in ("und", "haus", "garten", "nicht", "wasser", "schloss") for b in ("", "es", "en", "ung")]
    passage = _prose(rng, english, 70)
    texts = [(_prose(rng, english, 200), "en") for _ in range(20)] + [(_prose(rng, german, 200), "de") for _ in range(20)]
    texts += [texts[0], (texts[1][0] + " once more", "en"), ("1234 !? 5678", "en"), (None, "de"), ("", None)]
    texts += [(f"{_prose(rng, english, 60)} {passage} {_prose(rng, english, 60)}", None) for _ in range(3)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, lang, "made up", len(t or "")) for i, (t, lang) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    found, results = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, folder).checkpoint()
        results[name] = found
    return docs, results, corpus_pipeline.run(spark, folder)


def test_rejected_languages_and_copies_go(stages):
    docs, results, _ = stages
    named = {r["doc_id"]: r["lang"] for r in results["language identification"].collect()}
    assert set(named) == set(range(42)) | {45, 46, 47} and named[45] == "en"
    unique = {r["doc_id"] for r in results["near-duplicate removal"].collect()}
    assert unique == set(named) - {40, 41}
    assert all(results[name].columns == docs.columns for name in list(results)[:-1])


def test_only_the_first_copy_of_a_passage_stays(stages):
    docs, results, _ = stages
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    after = {r["doc_id"]: r["text"] for r in results["repeated passage removal"].collect()}
    assert all(after[i] == before[i] for i in after if i not in (46, 47))
    assert [len(after[i].split()) for i in (45, 46, 47)] == [190, 120, 120]


def test_every_text_left_is_packed(stages):
    _, results, whole = stages
    packed = results["sequence packing"]
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in results["repeated passage removal"].collect()}
    columns = ("doc_id", "piece", "length", "ids_crc32")
    assert sorted(whole.select(*columns).collect()) == sorted(packed.select(*columns).collect())
