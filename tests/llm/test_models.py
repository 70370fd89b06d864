from collections import Counter

import numpy as np
import pytest

from affinity.llm import quality_net, queries, toxicity


def held_out_verdicts(spark, folder, query, label):
    """``{(label, predicted): texts}`` of the labelled texts that the model hasn't learnt from."""
    scores = query(spark, folder)
    assert scores.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    known = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    return Counter((r[label], r.predicted) for r in known.select(label, "predicted").collect())


def test_held_out_toxic_texts_are_caught(spark, data_root):
    found = held_out_verdicts(spark, f"{data_root}/sf0.1", queries.toxicity_scores, "toxic")
    assert found[1, 1] >= 0.85 * (found[1, 0] + found[1, 1]) > 0
    assert found[0, 1] <= 0.01 * (found[0, 0] + found[0, 1])


def test_held_out_quality(spark, data_root):
    found = held_out_verdicts(spark, f"{data_root}/sf0.01", queries.quality_scores, "quality")
    assert found[0, 0] + found[1, 1] >= 0.9 * sum(found.values()) > 0


def test_toxicity_features_match_plain_counting(spark):
    def plain(text):
        data = b" " + bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in text.encode()) + b" "
        found = set()
        for length in toxicity.LENGTHS:
            for ngram, times in Counter(data[i:i + length] for i in range(len(data) - length + 1)).items():
                value = 0
                for c in ngram:
                    value = (value * 0x01000193 + c + 1) % 2**32
                value = (value ^ value >> 15) * (0x2C1B3C6D + 2 * length) % 2**32
                found |= {value * (0x9E3779B1 + 2 * least) % 2**32 >> 32 - toxicity.BUCKET_BITS for least in toxicity.REPEATS if times >= least}
        return sorted(found)

    texts = ["", "a", "abc", "abcdef", "Same same SAME same\tsame", "Ünïcödé 日本語 😀 " * 3, "x" * 50]
    found = toxicity.features(quality_net.pa.array(texts))
    assert [f.tolist() for f in found] == [plain(t) for t in texts]
    weights = np.random.default_rng(1).normal(size=toxicity.BUCKETS)
    scored = toxicity.score_toxicity(spark.createDataFrame([(t,) for t in texts], "text string"), (weights, 0.25)).collect()
    logits = {t: np.clip(sum(weights[f] for f in plain(t)) + 0.25, -30, 30) for t in texts}
    assert {r.text: r.score for r in scored} == pytest.approx({t: 1 / (1 + np.exp(-v)) for t, v in logits.items()}, rel=1e-4)


def test_odd_texts_get_scores(spark, documents):
    net = quality_net.train(["good text. And more.", "BAD!! BAD!!", None, ""], np.array([1, 0, 1, 0]), passes=2)
    model = toxicity.train(toxicity.features(quality_net.pa.array(["nice words", "vile words", None])), np.array([0, 1, 0]))
    for scored in (quality_net.score_quality(documents, net), toxicity.score_toxicity(documents, model)):
        assert scored.columns == ["doc_id", "text", "source", "score"]
        values = [r["score"] for r in scored.collect()]
        assert len(values) == documents.count() and all(0 <= v <= 1 for v in values)
    assert quality_net.score_quality(documents.filter("false"), net).count() == 0


def test_chunks_cover_every_byte():
    sizes = np.array([0, 1, 511, 512, 513, 960, 961, 5000])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts, owner = quality_net.cut_chunks(np.zeros(offsets[-1], np.uint8), offsets)
    covered = np.zeros(offsets[-1], bool)
    for start, text in zip(starts, owner):
        assert offsets[text] <= start
        covered[start:min(start + quality_net.CHUNK, offsets[text + 1])] = True
    assert covered.all() and set(owner) == set(range(len(sizes)))


def test_repeated_stems_mark_toxic_texts():
    """Made-up words: every text has the same stem once, toxic ones repeat it with other endings."""
    rng = np.random.default_rng(3)
    syllables = ["ka", "lo", "mi", "ten", "ur", "sa", "ve", "don"]

    def text(stems):
        words = ["".join(rng.choice(syllables, 3)) for _ in range(60)]
        for place in rng.choice(60, stems, replace=False):
            words[place] = "zorbeki" + rng.choice(syllables)
        return " ".join(words)

    labels = np.arange(300) % 3 == 0
    found = toxicity.features(quality_net.pa.array([text(5 if toxic else 1) for toxic in labels]))
    weights, offset = toxicity.train(found[:200], labels[:200])
    predicted = np.array([weights[f].sum() + offset > 0 for f in found[200:]])
    assert (predicted == labels[200:]).mean() >= 0.95


def test_without_labels_of_both_kinds_nothing_is_judged(spark, documents):
    for labels in ([], [1, 1], [0, 0]):
        labelled = spark.createDataFrame([(f"text {i}", label, label) for i, label in enumerate(labels)], "text string, toxic int, quality int")
        scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity(labelled)).select("score").collect()
        assert len(scores) == documents.count() and all(0 <= r["score"] < 0.01 for r in scores)
        scores = quality_net.score_quality(documents, quality_net.fit_quality(labelled)).select("score").collect()
        assert all(0.99 < r["score"] <= 1 for r in scores)
