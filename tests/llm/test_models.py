"""Quality, toxicity and language models on small made-up corpora."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from incidentlens.llm.katz import katz_scores, train_and_score, train_katz
from incidentlens.llm.line_quality import LineModel, content_only, judged, train_line_model
from incidentlens.llm.toxicity import fit_toxicity, toxicity_scores

ODD = [(90, None), (91, ""), (92, " \n "), (92, " \n ")]


def test_viterbi_finds_the_best_sequence():
    random = np.random.default_rng(4)
    model = LineModel(random.normal(size=10), random.normal(size=(2, 2)))
    features = random.normal(size=(7, 10))
    score = lambda p: sum(features[n] @ model.emission * y for n, y in enumerate(p)) + sum(model.transition[a, b] for a, b in zip(p, p[1:], strict=False))
    every = [[n >> k & 1 for k in range(7)] for n in range(128)]
    assert model.labels(features).tolist() == max(every, key=score)


def test_quality_counts_and_held_out_verdicts(spark):
    random = np.random.default_rng(5)
    words = [f"word{n}" for n in range(400)]
    prose = lambda: "\n".join(" ".join(random.choice(words, 12)) + "." for _ in range(4))
    junk = lambda: "\n".join(" | ".join(random.choice(words, 12)) + " |" for _ in range(4))
    rows = [(n, prose() if n % 2 else junk(), 7) for n in range(80)]
    docs = spark.createDataFrame([*rows, *((d, t, 7) for d, t in ODD)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)] + [(41, None)], "doc_id long, quality int")
    model = train_line_model(docs, labels)
    found = {r["doc_id"]: r for r in judged(docs, model).collect()}
    assert all(found[n]["kept"] == bool(n % 2) for n in range(40, 80))
    assert all(found[d]["base_failed"] and not found[d]["kept"] and found[d]["n_words"] == 0 for d, _ in ODD)
    assert {r["doc_id"] for r in content_only(docs, model).collect()} == {n for n in range(80) if n % 2}
    text = "a b c d e f\na b c d e f\n# g h"
    counts = judged(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert (counts["n_words"], counts["word_chars"], counts["n_symbols"], counts["n_dup_lines"], counts["n_repeat_words"]) == (15, 15, 1, 1, 12)


def test_toxicity_reaches_unseen_misspellings(spark):
    random = np.random.default_rng(6)
    words = ["".join(random.choice(list("aeiorstln"), 6)) for _ in range(300)]
    insults = ["blockhead", "numbskull", "nincompoop"]  # made-up abuse for the test
    def text(insult=None):
        chosen = list(random.choice(words, 40))
        return " ".join(chosen[:20] + ([insult] if insult else []) + chosen[20:])
    texts = [text(insults[n % 3] if n % 2 else None) for n in range(300)]
    model = fit_toxicity(texts, np.arange(300) % 2)
    asked = [text("blockheadd"), text("numbskul"), text(), text()]
    docs = spark.createDataFrame([*enumerate(asked), *ODD], "doc_id long, text string")
    found = {r["doc_id"]: r["predicted"] for r in toxicity_scores(docs, model).collect()}
    assert [found[n] for n in range(4)] == [1, 1, 0, 0]
    assert all(found[d] == 0 for d, _ in ODD)


def test_katz_scores_every_word_by_its_own_pairs(spark):
    random = np.random.default_rng(7)
    words = np.array([f"w{n}" for n in range(40)])
    texts = [" ".join(words[np.minimum(random.geometric(0.1, 30), 39)]) for _ in range(60)] + ["once only", ""]
    others = [(90, None), (91, "unseen w1"), (92, "w1 once only w2"), (93, "only once"), (None, "w3 w4")]
    docs = spark.createDataFrame([*enumerate(texts), *others], "doc_id long, text string")
    model = train_katz(docs.where("doc_id < 62"))
    pairs_of = lambda text: list(zip(["", *(text or "").split()], [*(text or "").split(), ""], strict=True))
    pairs = Counter(p for t in texts for p in pairs_of(t))
    single = Counter(b for t in texts for _, b in pairs_of(t))
    slots = sum(single.values()) + len(single) + 1
    assert (model.tokens, model.slots) == (sum(single.values()), slots)
    kept = lambda pair: pairs[pair] * (model.discount[pairs[pair]] if pairs[pair] <= 5 else 1)
    own = lambda word: (single[word] + 1) / slots

    def probability(context, word):
        after = [p for p in pairs if p[0] == context]
        if not after:
            return own(word)
        total, left = sum(pairs[p] for p in after), sum(map(kept, after))
        total += left == total
        return kept((context, word)) / total if (context, word) in pairs else (1 - left / total) / (1 - sum(own(b) for _, b in after)) * own(word)

    for context in single:
        assert abs(sum(probability(context, w) for w in [*single, "unseen"]) - 1) < 1e-9
    found = {r["doc_id"]: r for r in katz_scores(docs, model).collect()}
    assert len(found) == len(texts) + len(others)
    for doc, text in [*enumerate(texts), *others]:
        tokens = pairs_of(text)
        assert (found[doc]["n_tokens"], found[doc]["n_known"]) == (len(tokens), sum(single[b] > 0 for _, b in tokens))
        assert abs(found[doc]["base_score"] - sum(np.log10(own(b)) for _, b in tokens)) < 1e-9
        assert abs(found[doc]["score"] - sum(np.log10(probability(*p)) for p in tokens)) < 1e-9


def test_katz_counts_once_and_moves_little_for_each_token(spark):
    random = np.random.default_rng(11)
    texts = [" ".join(f"w{n}" for n in random.zipf(1.3, 400) % 5000) for _ in range(120)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    model, found = train_and_score(docs, F.col("doc_id") % 3 != 0)
    apart = train_katz(docs.where("doc_id % 3 != 0"))
    assert (model.tokens, model.slots) == (apart.tokens, apart.slots)
    assert model.tokens == 80 * 401
    expected = {r["doc_id"]: r for r in katz_scores(docs, apart).collect()}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.allclose(row, expected[row["doc_id"]], rtol=1e-12)
    answers = model.counts.agg(F.sum(F.octet_length("found"))).first()[0]
    assert answers < 2 * 120 * 401
