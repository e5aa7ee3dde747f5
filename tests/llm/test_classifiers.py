import random

import numpy as np

from skein.llm import language, quality, toxicity
from skein.llm.common import sampled_by_class

WORDS = {
    "xa": "the and with from this that have been were which there their about".split(),
    "xb": "der und mit von diese nicht haben wurde welche dort über auch nach".split(),
}
INSULTS = "grobblewort snarfnik blimpkopf".split()  # made up


def _text(rng, lang="xa", n=60):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def _toxic(rng):
    words = _text(rng).split()
    for i in rng.sample(range(60), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


def test_toxic_documents_are_found(spark):
    rng = random.Random(1)
    rows = [(i, _toxic(rng) if i % 4 == 0 else _text(rng), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic").where("doc_id < 300"))
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, "word " * 50_000), (1004, "a\x00b")]
    docs = table.drop("toxic").union(spark.createDataFrame(odd, "doc_id long, text string"))
    scores = dict(toxicity.toxicity(docs, model).collect())
    held = [(scores[i] >= 0.7) == bool(y) for i, _, y in rows if i >= 300]
    assert np.mean(held) > 0.95
    assert all(0 <= s <= 1 for s in scores.values())
    assert scores[1000] == scores[1001] == scores[1002] < 0.5
    kept = toxicity.drop_toxic(docs, model)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in scores.items() if s < 0.7}


def test_all_labelled_documents_are_counted(spark):
    rng = random.Random(6)
    rows = [(i, _toxic(rng) if i % 2 else _text(rng), i % 2) for i in range(600)]
    rows += [(i, _text(rng) + " quxvazzle", 1) for i in range(600, 603)]  # a made-up insult that few documents have
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    unlabelled = spark.createDataFrame([(1000, "ñandú")], "doc_id long, text string")
    model = toxicity.fit_toxicity(table.drop("toxic").union(unlabelled), table.drop("text"), per_class=60)
    grams, _ = toxicity._ngrams(["quxvazzle"])
    own = model.table[np.searchsorted(model.keys, grams[4][5:].view(np.int64))]
    assert (model.keys[np.searchsorted(model.keys, grams[4][5:].view(np.int64))] == grams[4][5:].view(np.int64)).all()
    assert (own[:, 1] > 0).all() and (own[:, 0] == 0).all()
    shared = toxicity._ngrams(["ñandú"])[0][1][2:3].view(np.int64)
    assert shared[0] in model.keys


def test_most_toxic_run_may_start_at_any_word(monkeypatch):
    model = toxicity.ToxicityModel(toxicity.pd.DataFrame())
    monkeypatch.setattr(model, "word_scores", lambda words: np.array([3.0 if w == "bad" else -1.0 for w in words]))
    for at in (0, 3, 5, 199_997, 200_000, 200_003):
        words = ["fine"] * 200_010
        words[at : at + 6] = ["bad"] * 6
        assert model.features(" ".join(words))[1] == 3.0
    assert model.features("bad bad")[1] == 1.0


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxicity(docs, model).first().score < 0.5
    assert toxicity.toxicity(docs.limit(0), model).count() == 0


def test_languages(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, ("xa", "xb")[i % 2]), ("xa", "xb")[i % 2]) for i in range(200)]
    rows += [(900, None, "xa"), (901, "12 + 3", None), (902, "", "xb"), (903, _text(rng, "xb", 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = {r.doc_id: r for r in language.languages(docs, language.fit_languages(docs.where("doc_id < 100"))).collect()}
    assert all(out[i].lang_pred == ("xa", "xb")[i % 2] for i in range(100, 200))
    assert [out[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in out.values())


def test_quality(spark):
    rng = random.Random(3)
    junk = [lambda: " ".join(w + "###" for w in _text(rng).split()), lambda: " ".join([rng.choice(INSULTS)] * 60)]
    rows = [(i, junk[i % 2]() if i % 3 == 0 else _text(rng), int(i % 3 != 0)) for i in range(500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit_quality(table.drop("quality"), table.select("doc_id", "quality").where("doc_id < 400"))
    docs = table.drop("quality").union(
        spark.createDataFrame([(900, None), (901, ""), (902, "the and " * 60_000)], "doc_id long, text string")
    )
    scores = dict(quality.quality(docs, network).collect())
    assert np.mean([(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 400]) > 0.95
    assert len(scores) == 503 and scores[900] == scores[901]


def test_samples_are_bounded_and_skip_missing_classes(spark):
    rows = spark.range(2000).selectExpr("id", "if(id < 1900, 'a', if(id < 1950, 'b', null)) kind")
    sizes = dict(sampled_by_class(rows, "id", "kind", 100).groupBy("kind").count().collect())
    assert sizes["b"] == 50 and 50 < sizes["a"] < 160 and None not in sizes
