"""Classifiers are tested on texts made up for the purpose, part of which they don't learn from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from verdant.llm.language import identify_languages
from verdant.llm.quality_ranking import preference_pairs, score_quality
from verdant.llm.toxicity import learn_toxicity, score_toxicity, text_terms

PLAIN = "garden soil water plant leaf root seed sun rain tool path bed green tall small bright".split()
RUDE = "blockhead nitwit dimwit".split()  # invented stand-ins for insults
OTHER = "jardín suelo agua planta hoja raíz semilla sol lluvia camino verde alto pequeño árbol".split()


def sentence(pick, words, n):
    return " ".join(pick.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def labels(spark):
    return lambda rows: spark.createDataFrame(rows, "doc_id long, label int")


def accuracy(scored, truth, limit, learned):
    tested = [(r.score >= limit) == bool(truth[r.doc_id]) for r in scored.collect() if r.doc_id in truth and r.doc_id >= learned]
    return sum(tested) / len(tested)


def test_quality_ranks_clean_text_above_junk(documents, labels):
    pick = random.Random(1)
    texts, truth = [], {}
    for i in range(400):
        truth[i] = int(pick.random() < 0.7)
        text = sentence(pick, PLAIN, pick.randint(20, 200))
        texts.append(text if truth[i] else pick.choice([text.upper().replace(" ", "!! "), text.replace(" ", "### "), " ".join([PLAIN[i % 9]] * 60)]))
    docs = documents([*texts, None, "", "x" * 300_000], extra=("score", "label"))
    scored = score_quality(docs, labels([(i, truth[i]) for i in range(250)]), "label")
    assert accuracy(scored, truth, 0.5, 250) > 0.97
    assert all(0 <= r.score <= 1 for r in scored.collect()) and scored.count() == 403


def test_every_labelled_document_is_in_a_pair(spark):
    rows = spark.range(60_000).selectExpr("id as doc_id", "if(id < 30, 0, 1) as label", "array(double(id), if(id < 30, -1.0D, 0.0D)) as x")
    pairs = preference_pairs(rows, {0: 30, 1: 59_970}).selectExpr("x[0] as apart", "x[1] as sides").collect()
    assert {r.sides for r in pairs} == {1.0} and len(pairs) == 59_970
    # The ids of the good ones minus those of the bad ones, each of which is used about equally often.
    assert abs(sum(r.apart for r in pairs) - sum(range(30, 60_000)) + 14.5 * 59_970) < 10_000


def test_toxicity_finds_insults_anywhere(documents, labels):
    pick = random.Random(2)
    texts, truth = [], {}
    for i in range(600):
        truth[i] = int(i % 5 == 0)
        words = sentence(pick, PLAIN, pick.randint(20, 300)).split(" ")
        for _ in range(2 * truth[i]):
            words.insert(pick.randint(0, len(words)), pick.choice(RUDE).upper() + ",")
        texts.append(" ".join(words))
    docs = documents([*texts, None, ""], extra=("toxic", "terms"))
    scored = score_toxicity(docs, labels([(i, truth[i]) for i in range(400)]), "label")
    assert accuracy(scored, truth, 0.3, 400) > 0.97
    assert {r.doc_id: r.score < 0.3 for r in scored.collect() if r.doc_id >= 600} == {600: True, 601: True}


def test_languages_of_documents_and_of_switched_text(documents):
    pick = random.Random(3)
    texts = [sentence(pick, OTHER if i % 2 else PLAIN, pick.randint(5, 80)) for i in range(200)]
    mixed = sentence(pick, PLAIN, 100) + " " + sentence(pick, OTHER, 50)
    docs = documents([*texts, mixed, None, "", "12 34 ... “”"]).drop("lang")
    known = docs.where("doc_id < 100").selectExpr("doc_id", "if(doc_id % 2 = 1, 'es', 'en') as lang")
    got = {r.doc_id: r for r in identify_languages(docs, known).collect()}
    assert all(got[i].lang_pred == ("es" if i % 2 else "en") for i in range(100, 200))
    assert got[200].lang_pred == "en" and abs(got[200].shares["es"] - 1 / 3) < 0.1
    assert [(got[i].lang_pred, got[i].score, got[i].shares) for i in (201, 202, 203)] == [("und", 0.0, {})] * 3


def test_nothing_to_learn_from_and_empty_tables(documents, labels):
    docs = documents(["some text", None])
    assert [r.score for r in score_quality(docs, labels([]), "label").collect()] == [0.5, 0.5]
    assert [r.score for r in score_toxicity(docs, labels([(0, 0)]), "label").collect()] == [0.0, 0.0]
    assert [r.lang_pred for r in identify_languages(docs, docs.where("false")).collect()] == ["und", "und"]
    none = documents([])
    assert score_quality(none, labels([]), "label").count() + score_toxicity(none, labels([]), "label").count() == 0


def test_toxicity_is_learned_from_pairs_of_neutral_words():
    """Made-up texts in which every word is as common in clean ones, and only matching pairs are toxic."""
    pick = np.random.default_rng(6)
    filler = [f"filler{i:03d}"[::-1] for i in range(300)]
    texts, label = [], []
    for i in range(1600):
        first = pick.integers(6)
        second = first if i % 2 else (first + pick.integers(1, 6)) % 6
        words = [*pick.choice(filler, 12), f"{'abcdef'[first]}lo", f"{'abcdef'[second]}hi"]
        texts.append(" ".join(pick.permutation(words)))
        label.append(i % 2)
    ((hashes, rows),) = text_terms(pa.array(texts))
    hashes, label = [hashes[a:b] for a, b in zip(rows[:-1], rows[1:])], np.array(label)
    found, times = zip(*(np.unique(h, return_counts=True) for h in hashes[:1200]))
    model = learn_toxicity(found, times, label[:1200].astype(float), np.ones(1200))
    scores = np.concatenate([model.scores(model.inputs(h, np.array([0, len(h)]))) for h in hashes[1200:]])
    assert ((scores >= 0.5) == label[1200:]).mean() > 0.9
