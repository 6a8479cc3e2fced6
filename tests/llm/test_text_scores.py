"""Language, quality, toxicity and domain scores on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.llm import domain, language, quality, queries, toxicity

WORDS = {
    "en": "the and with house river little window green morning water stone bread".split(),
    "de": "der und mit haus fluss kleines fenster gruen morgen wasser stein brot schoen".split(),
}
ODD_TEXTS = [None, "", " \n\t ", "12 34 ½", "x", "é" * 5000, "a " * 30000, "\u0000   y"]


def sentences(lang: str, n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, sentences(k, 60 + i, i), k) for i, k in enumerate(["en", "de"] * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def odd_rows(spark):
    rows = [(i, t, None, "clash") for i, t in enumerate(ODD_TEXTS)] + [(None, "the house", None, "x"), (4, "x", None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_language_of_held_out_texts(spark, labelled):
    models = language.fit(labelled)
    fresh = spark.createDataFrame([(i, sentences(k, 12, 900 + i), k) for i, k in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.predict(fresh, models).collect()}
    assert all(got[r["doc_id"]] == r["lang"] for r in fresh.collect())


def test_models_prefer_their_own_words():
    models = language.kneser_ney({"a": {"abab": 3, "abba": 1}, "b": {"cdcd": 2, "dcdc": 2}}, order=3)
    own, other = models.word_losses(["abab", "cdcd", "zz"])[:, 0], models.word_losses(["abab", "cdcd", "zz"])[:, 1]
    assert own[0] < other[0] and own[1] > other[1]
    assert (own > 0).all() and (other > 0).all()


def test_language_of_odd_texts(spark, labelled, odd_rows):
    got = language.predict(odd_rows, language.fit(labelled)).collect()
    assert len(got) == odd_rows.count()
    unknown = {r["doc_id"] for r in got if r["lang_pred"] == "und"}
    assert unknown == {0, 1, 2, 3}
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language.predict(odd_rows.limit(0), language.fit(labelled.limit(0))).count() == 0


def test_base_counts():
    words = b"a b c x a b c y z".split()
    assert quality.repeated_words(words) == 6
    assert quality.repeated_words([]) == 0
    assert quality.repeated_words([b"a"] * 4) == 4
    assert quality.repeated_lines("a b\n\nc\na b\n\na b") == 2


def test_repeated_words_match_plain_count():
    draw = random.Random(4)
    for _ in range(50):
        words = [draw.choice("abc").encode() for _ in range(draw.randint(0, 40))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_keeps_prose_and_drops_tables(spark, labelled):
    table = " ".join(f"| {a}{b} ###" for a in "QWXYZ" for b in range(90))
    junk = spark.createDataFrame([(1000, table, "en")], labelled.schema)
    draw = random.Random(1)
    prose = spark.createDataFrame(
        [(i, " ".join(draw.choice(WORDS["en"]) + draw.choice(["", "", "a", "o", "ed"]) for _ in range(400)), "en") for i in range(30)], labelled.schema
    )
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(prose.union(junk), quality.references(prose)).collect()}
    assert not kept.pop(1000)
    assert all(kept.values())


def test_references_count_every_word_however_rows_are_dealt(spark):
    # One word is in a single document of a hundred, which has no other.
    rows = [(i, "house river " * 30 if i else "rare " * 60, "en") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for parts in (1, 16):
        known = quality.references(docs.repartition(parts, "doc_id"))
        assert set(known.words) == {b"house", b"river", b"rare"}
        assert known.shares[0] == pytest.approx([0.495, 0.01, 0.495, 0])


def test_quality_of_odd_texts(spark, odd_rows):
    got = quality.judge(odd_rows).collect()
    assert len(got) == odd_rows.count()
    assert not any(r["kept"] for r in got if r["n_words"] < 50)
    assert quality.judge(odd_rows.limit(0)).count() == 0


@pytest.fixture(scope="module")
def insults(spark):
    # Made-up insults stand in for toxic language.
    draw = random.Random(2)
    rows = []
    for i in range(200):
        toxic = i % 4 == 0
        words = sentences("en", 40, i).split()
        if toxic:
            words.insert(draw.randrange(40), draw.choice(["blockhead", "numpty"]))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_sees_through_disguise(spark, insults):
    model = toxicity.fit(insults)
    texts = ["you bl0ckh3ad", "you b l o c k h e a d now", "nuuuumpty!", "n.u.m.p.t.y", "BLOCKHEAD,", "the little house", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(rows, model).collect()}
    assert all(got[i] >= 0.7 for i in range(5)), got
    assert all(got[i] < 0.3 for i in (5, 6, 7)), got


def test_toxicity_learns_from_every_labelled_document(spark):
    """A word of a few toxic documents among many gets its weight from all of them."""
    # Made-up insults stand in for toxic language.
    clean = spark.range(24_000).select(F.concat_ws(" ", F.lit("the quiet river"), "id").alias("text"), F.lit(0).alias("toxic"))
    toxic = spark.createDataFrame([(f"the {w} {i}", 1) for i in range(12) for w in ("numpty", "blockhead")], "text string, toxic int")
    model = toxicity.fit(clean.union(toxic))
    assert {w: model.weights[f"{w} "] for w in ("numpty", "blockhead")} == {w: pytest.approx(12.1 / 12.6) for w in ("numpty", "blockhead")}


def test_character_model_counts_all_words(spark):
    texts = ["Ab ab, a1b", " ab\tc", None, "é²ab"]
    model = toxicity.learn_characters(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    grams, contexts = Counter(), Counter()
    for word in (w for t in texts for w in language.letter_words(t)):
        padded = f"^^{word}$"
        for i in range(2, len(padded)):
            for order in range(3):
                grams[padded[i - order : i + 1]] += 1
                contexts[padded[i - order : i], order] += 1
    assert model.grams == {g: pytest.approx(n / contexts[g[:-1], len(g) - 1]) for g, n in grams.items()}


def test_toxicity_of_odd_texts(spark, odd_rows, insults):
    for model in (toxicity.fit(insults), toxicity.fit(insults.where("toxic = 0")), toxicity.fit(insults.limit(0))):
        got = toxicity.score(odd_rows, model).collect()
        assert len(got) == odd_rows.count() and all(0 <= r["score"] < 0.7 for r in got)


def test_target_texts_score_lower(spark, labelled, odd_rows):
    models = domain.fit(labelled.where("lang = 'de' and doc_id < 40"), labelled)
    rows = domain.score(labelled.where("doc_id >= 40"), models).join(labelled.select("doc_id", "lang"), "doc_id").collect()
    assert max(r["difference"] for r in rows if r["lang"] == "de") < min(r["difference"] for r in rows if r["lang"] == "en")
    odd = domain.score(odd_rows, models).collect()
    assert len(odd) == odd_rows.count()
    assert all((r["difference"] is None) == (r["n_words"] == 0) for r in odd)
    assert domain.score(odd_rows, domain.fit(odd_rows.limit(0), odd_rows.limit(0))).where(F.isnan("difference")).isEmpty()


def test_every_good_document_is_in_the_target(spark, scratch):
    """With all documents labelled good, both models are the same."""
    rows = spark.range(20_400).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("a"), F.col("id") % 7, F.col("id") % 5).alias("text"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    rows.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    got = queries.target_likeness(spark, scratch)
    assert got.where("abs(difference) < 1e-9").count() == 20_400


@pytest.mark.parametrize("pair_share", [domain.PAIR_SHARE, 0.02, 2.0], ids=["sent", "some joined", "joined"])
def test_losses_match_plain_counts(spark, monkeypatch, pair_share):
    """Losses are the same whether pairs are sent to every task or joined."""
    monkeypatch.setattr(domain, "PAIR_SHARE", pair_share)
    monkeypatch.setattr(domain, "WORD_SHARE", 0.0)
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdef", [9, 5, 3, 2, 1, 1], k=draw.randint(1, 30))) for _ in range(60)]
    texts = [*texts, texts[0], None, ""]
    rows = spark.createDataFrame([(i % 50, t, i) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    got = domain.score(rows, domain.fit(rows.where("place < 20"), rows)).collect()

    split = [(t or "").split() for t in texts]
    expected = []
    single, pairs, sizes = [], [], [sum(map(len, s)) for s in (split[:20], split)]
    for some in (split[:20], split):
        single.append(Counter(w for t in some for w in t))
        pairs.append(Counter(p for t in some for p in zip(t, t[1:], strict=False)))
    scale = [1.0, sizes[0] / sizes[1]]
    for i, words in enumerate(split):
        losses = []
        for m in (0, 1):
            mass = sum(single[m][w] * scale[m] + 0.5 * scale[1] for w in [*single[1], "unseen"])
            p = [(single[m][w] * scale[m] + 0.5 * scale[1]) / mass for w in words]
            for k, pair in enumerate(zip(words, words[1:], strict=False), 1):
                seen = pairs[m][pair] * scale[m] if max(pairs[0][pair], pairs[1][pair]) > 1 else 0
                p[k] = (seen + domain.PRIOR * p[k]) / (single[m][pair[0]] * scale[m] + domain.PRIOR)
            losses.append(-sum(map(math.log2, p)) / len(words) if words else None)
        expected.append((i % 50, len(words), *losses))

    def order(row):
        return row[0], row[1], row[2] or 0

    for g, e in zip(sorted(got, key=order), sorted(expected, key=order), strict=True):
        assert tuple(g[:2]) == e[:2] and (g["target_loss"], g["corpus_loss"]) == (pytest.approx(e[2]), pytest.approx(e[3]))
