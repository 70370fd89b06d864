import pytest

from affinity.operators.embedding import embed_items, embed_with_model, fit_tag_model, tag_vectors_from_model


def test_mean_pooling_hand_case(spark):
    words = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0]), ("X", [5.0, 5.0])], "word string, vector array<float>")
    items = spark.createDataFrame([("i1", ["x", "y"]), ("i2", ["x", "x", "y"]), ("i3", ["x", "unknown"]), ("i4", ["nope"])],
                                  "id string, tags array<string>")
    out = {r.id: r.vector for r in embed_items(items, words).collect()}
    assert out["i1"] == pytest.approx([0.5, 0.5])
    assert out["i2"] == pytest.approx([2 / 3, 1 / 3])
    assert out["i3"] == pytest.approx([0.5, 0.0])
    assert out["i4"] == [0.0, 0.0]


def test_tag_model_learns_every_tag_with_a_fixed_seed(spark):
    docs = spark.createDataFrame([(f"d{i}", [f"t{i % 5}", f"t{(i + 1) % 5}", "T0"]) for i in range(30)],
                                 "id string, tags array<string>")
    first = {r.word: r.vector for r in tag_vectors_from_model(fit_tag_model(docs, vector_size=8, seed=1)).collect()}
    again = {r.word: r.vector for r in tag_vectors_from_model(fit_tag_model(docs, vector_size=8, seed=1)).collect()}
    assert set(first) == {"t0", "t1", "t2", "t3", "t4", "T0"}
    assert all(len(v) == 8 for v in first.values())
    # The partitions' results are added up in any order.
    assert all(first[w] == pytest.approx(again[w], abs=0.01) for w in first)
    exact = [{r.word: r.vector for r in tag_vectors_from_model(fit_tag_model(docs, vector_size=8, seed=1, num_partitions=1)).collect()} for _ in range(2)]
    assert exact[0] == exact[1]


def test_pooling_matches_word2vec_transform(spark):
    docs = spark.createDataFrame([(f"d{i}", [f"t{i % 4}", f"t{(i * 3) % 4}"]) for i in range(12)],
                                 "id string, tags array<string>")
    model = fit_tag_model(docs, vector_size=6, seed=3)
    ours = {r.id: r.vector for r in embed_items(docs, tag_vectors_from_model(model)).collect()}
    theirs = {r.id: r.vector for r in embed_with_model(model, docs).collect()}
    for k, v in theirs.items():
        assert ours[k] == pytest.approx(v, rel=1e-5, abs=1e-6)


def test_join_path_equals_broadcast_path(spark, monkeypatch):
    import affinity.operators.embedding as emb

    words = spark.createDataFrame([("x", [1.0, 0.0]), ("y", [0.0, 1.0]), ("z", [2.0, -1.0])], "word string, vector array<float>")
    items = spark.createDataFrame([("i1", ["x", "y"]), ("i2", ["x", "x", "y"]), ("i3", ["x", "unknown"]), ("i4", ["nope"]),
                                   ("i5", ["z", None, "y"]), ("i6", [])], "id string, tags array<string>")
    broadcast = {r.id: r.vector for r in embed_items(items, words).collect()}
    monkeypatch.setattr(emb, "BROADCAST_BUDGET_BYTES", 1)
    joined = {r.id: r.vector for r in emb.embed_items(items, words).collect()}
    assert set(broadcast) == set(joined) == {"i1", "i2", "i3", "i4", "i5"}
    for key, vec in broadcast.items():
        assert joined[key] == pytest.approx(vec)
    assert joined["i5"] == pytest.approx([2 / 3, 0.0])
