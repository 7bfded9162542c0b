"""Toxicity and the pipeline.  The insults are made up for the tests."""

import random

import pytest
from landed import data_dir
from pyspark.sql import functions as F
from rows import TEXTS, documents

import corpus_pipeline
from restweave.llm import queries, toxicity
from restweave.llm.tables import read

# Without words that would deny the insults behind them.
WORDS = [a + b + c for a in "bdfglmnprst" for b in ("ar", "en", "il", "o", "us") for c in ("", "t", "ka", "mi") if a + b + c not in toxicity.NEGATIONS]
INSULTS = ["zorgface", "blarnok"]


def labelled(n=900, seed=1):
    """Documents of random words; every fifth is toxic and has an insult or a
    word that begins with ``krav``."""
    rng, out = random.Random(seed), []
    for i in range(n):
        words, toxic = rng.choices(WORDS, k=rng.randrange(20, 80)), i % 5 == 0
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice([*INSULTS, "krav" + rng.choice(WORDS)]))
        out.append((i, " ".join(words) + ".", int(toxic)))
    return out


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = labelled()
    copies = " ".join(random.Random(9).choices([w + "xx" for w in WORDS], k=60)) + " zorgface"
    rows += [(5000 + i, copies + f" {i}", 1) for i in range(300)]  # one toxic text, copied
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    return toxicity.learned(documents(spark, [r[:2] for r in rows] + TEXTS[-1:]), labels)


def test_lexicon_has_insults_and_not_the_words_of_copies(lexicon):
    assert {*INSULTS} <= {*lexicon.words} and "krav" in lexicon.beginnings
    assert not [w for w in lexicon.words if w.endswith("xx")]


def test_texts_that_share_a_passage_are_no_copies(spark):
    passage = " This text may be shared under the same terms as long as its source is named."
    rows = [(i, text + passage, toxic) for i, text, toxic in labelled(400, seed=3)]
    found = toxicity.learned(documents(spark, [r[:2] for r in rows]), spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int"))
    assert {*INSULTS} <= {*found.words} and "krav" in found.beginnings


def test_unseen_documents_are_told_apart(spark, lexicon):
    rows = labelled(300, seed=2)
    docs = documents(spark, [r[:2] for r in rows])
    scores = dict(tuple(r) for r in docs.select("doc_id", toxicity.toxicity(docs, F.col("text"), lexicon)).collect())
    assert [i for i, _, toxic in rows if (scores[i] >= 0.7) != toxic] == []


@pytest.fixture(scope="module")
def grammar():
    return toxicity.Grammar(toxicity.Lexicon(frozenset({"zorgface", "blarnok"}), frozenset({"krav"})))


def test_surroundings_change_the_weight_of_a_clause(grammar):
    plain = grammar.clause("a zorgface there")
    assert grammar.clause("you zorgface") == grammar.clause("zorgface, you") == 2 * plain > plain > grammar.clause("you are not a zorgface") > 0
    assert plain > grammar.clause("someone said zorgface") > 0 == grammar.clause("calm words")
    assert grammar.clause("they will kill you") > plain > grammar.clause("they never kill you") > 0 == grammar.clause("kill the lights")


def test_no_isolated_word_decides(grammar):
    assert grammar.score("calm " * 100_000 + "a zorgface") < 0.5 < 0.7 < grammar.score("you zorgface")
    assert 0.7 < grammar.score("A zorgface. And a kravish one.") < grammar.score("You zorgface. You blarnok!")
    assert grammar.score("") == grammar.score("xzorgface") < grammar.score("zorgface")


def test_insults_are_found_after_apostrophes_and_in_quotes(grammar):
    assert [grammar.score(t) for t in ("l'zorgface", "'zorgface'", "_zorgface_", "Zorgface!")] == [grammar.score("a zorgface")] * 4


def plain_weight(words):
    """The rules of the grammar, one word after the other."""
    t, near = toxicity, lambda i, part: part in words[max(i - t.REACH, 0) : i]
    total, found = 0.0, []
    for i, word in enumerate(words):
        what = word if word in (t.INSULT, t.TARGET) else None
        if word == t.TARGET and near(i, t.THREAT):
            what = t.THREAT
        if what in (t.INSULT, t.THREAT) and (near(i, t.NEGATION) or t.REPORT in words[:i]):
            what = t.WEAK
        found.append(what)
        before = found[max(i - t.REACH, 0) : i]
        total += {t.INSULT: t.PLAIN, t.THREAT: t.MENACING, t.WEAK: t.WEAKENED}.get(what, 0)
        total += t.AIMED * (what == t.INSULT and t.TARGET in before or what == t.TARGET and t.INSULT in before)
    return total


def test_the_composed_grammar_agrees_with_its_rules():
    rng, grammar = random.Random(4), toxicity.clause_grammar()
    words = [toxicity.OTHER] * 3 + [toxicity.INSULT, toxicity.THREAT, toxicity.TARGET, toxicity.NEGATION, toxicity.REPORT]
    for _ in range(5000):
        clause = rng.choices(words, k=rng.randrange(12))
        assert grammar.read(clause)[1] == plain_weight(clause), clause


def test_held_out_documents(spark):
    folder = data_dir("sf0.1")
    found = queries.toxicity_scores(spark, folder).filter("held_out").join(read(spark, folder, "labels"), "doc_id").collect()
    toxic, clean = ([r for r in found if r.toxic == t] for t in (1, 0))
    assert sum(r.predicted for r in toxic) >= 0.9 * len(toxic) and sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_odd_rows_have_a_score(spark, lexicon):
    docs = documents(spark)
    scores = [r[0] for r in docs.select(toxicity.toxicity(docs, F.col("text"), lexicon)).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    nothing = toxicity.learned(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert not nothing.words and 0 < toxicity.Grammar(nothing).score("zorgface") < 0.5


def test_pipeline_drops_toxic_repeated_and_leaked_documents(spark, tmp_path):
    rows = labelled()
    item = " ".join(WORDS[:30])
    texts = [r[:2] for r in rows] + [(2000, "before " + item + " after"), (2001, rows[1][1]), (2002, rows[1][1]), (2003, None)]
    # Different texts without an id or under one id, one of them leaked.
    texts += [(None, "no id at all here."), (None, "nor has this other one."), (2004, "one text of two."), (2004, "and the second, longer."), (2004, item)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = read(spark, str(tmp_path), "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "shard", "bits"], name
    kept = sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    clean = [i for i, _, toxic in rows if not toxic]
    assert kept == [*clean, 2003, 2004, 2004]
    assert docs.filter("doc_id IS NULL").count() == 2
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {*kept, None}
