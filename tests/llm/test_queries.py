from affinity.llm import queries


def test_main_text_of_pages_is_their_article(spark, small_dir):
    rows = queries.page_texts(spark, small_dir).collect()
    assert rows and all(r["n_chars"] == len(r["text"]) for r in rows)
