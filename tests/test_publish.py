from affinity.operators.catalog import clean_catalog, to_documents
from affinity.operators.embedding import embed_items, fit_tag_model, tag_vectors_from_model
from affinity.operators.similarity import top_k_similar


def test_disjoint_tag_groups_give_in_group_neighbours(spark):
    groups = {"a": [f"a{i}" for i in range(6)], "b": [f"b{i}" for i in range(6)]}
    rows = []
    for g, tags in groups.items():
        for n in range(120):
            rows.append((f"{g}{n:03d}", [tags[n % 6], tags[(n + 1) % 6], tags[(n + 3) % 6]]))
    docs = spark.createDataFrame(rows, "id string, tags array<string>")
    model = fit_tag_model(docs, vector_size=16, max_iter=10, seed=5)
    ranked = top_k_similar(embed_items(docs, tag_vectors_from_model(model)), k=5).collect()
    same = sum(r.id[0] == r.neighbor_id[0] for r in ranked)
    assert same / len(ranked) >= 0.95
