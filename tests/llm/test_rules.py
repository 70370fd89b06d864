import re
from collections import Counter

from affinity.llm import repetition, sharding, url_templates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    lines, repeated = [line for line in (text or "").split("\n") if WORD.search(line)], set()
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    for i in range(len(words) - 4):
        if windows[tuple(words[i:i + 5])] > 1:
            repeated.update(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_repetition_equals_plain_counting(documents):
    rows = repetition.apply_rules(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_measures(r["text"])
        assert r["base_failed"] == (r["n_words"] < 10 or 100 * r["n_repeat_words"] > 20 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["kept"] and by_id[7]["kept"] and not by_id[10]["kept"]
    assert repetition.apply_rules(documents.filter("false")).count() == 0


def test_repeated_shares_equal_plain_counting(documents):
    limits = {2: 0.5, 3: 0.5, 5: 0.5, 7: 0.5}
    for r in repetition.apply_rules(documents, window_limits=limits).collect():
        words, seen, again = WORD.findall(r["text"] or ""), set(), 0
        total = max(sum(map(len, words)), 1)
        for length, share in zip(limits, r["window_shares"]):
            windows = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
            counts = Counter(windows)
            covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + length)}
            assert abs(share - sum(len(words[j]) for j in covered) / total) < 1e-12
        for line in (r["text"] or "").split("\n"):
            again += sum(map(len, WORD.findall(line))) if line in seen else 0
            seen.add(line)
        assert abs(r["line_share"] - again / total) < 1e-12
        assert r["kept"] == (not r["base_failed"] and max(r["window_shares"]) <= 0.5 and r["line_share"] <= repetition.LINE_LIMIT)


def test_shards_have_equal_sizes_and_the_same_mixture(documents):
    rows = sharding.interleave(documents.withColumnRenamed("score", "shard"), shards=4).collect()
    total = documents.count()
    assert len(rows) == total
    by_shard: dict = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r)
    assert set(by_shard) == set(range(4))
    sizes = [len(x) for x in by_shard.values()]
    assert max(sizes) - min(sizes) <= 1
    for shard in by_shard.values():
        assert sorted(r["slot"] for r in shard) == list(range(len(shard)))
        assert abs(sum(r["source"] == "hot" for r in shard) - 10) <= 1
    assert sharding.interleave(documents.filter("false")).count() == 0


def test_rules_and_templates_judge_urls(spark):
    # Made-up URLs: one section of a site holds mostly bad pages.
    rows = [(f"https://Site.example/spam/{i}.html", i % 10 == 0) for i in range(60)]
    rows += [(f"https://site.example/news/{i}.html", True) for i in range(60)]
    rows += [(f"https://site.example/spam/{900 + i}.html", None) for i in range(3)]
    rows += [(u, None) for u in ("http://a.net/x?q", "https://example.net/en/1#t", "http://www.example.com/de/2",
                                 "http://x.org/fr/", None, "no scheme", "http://notnet/", "HTTP://B.ORG:80?x://y")]
    urls = spark.createDataFrame(rows, "url string, host boolean").withColumnRenamed("host", "rule")
    judged = url_templates.judge_urls(urls.withColumnRenamed("rule", "label"), ["example.net/en/", "org/fr/"],
                                      ["net/", "example.com/de/"], good="label").collect()
    assert len(judged) == len(rows)
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}
    assert found["https://site.example/spam/901.html"] == ("site.example", "/spam/901.html", None, "block")
    assert found["https://site.example/news/1.html"][3] == "allow"
    assert found["http://a.net/x?q"] == ("a.net", "/x", "net/", "block")
    assert found["https://example.net/en/1#t"][2:] == ("example.net/en/", "allow")
    assert found["http://www.example.com/de/2"][2:] == ("example.com/de/", "block")
    assert found["http://x.org/fr/"][2:] == ("org/fr/", "allow")
    assert found[None] == found["no scheme"] == ("", "", None, "allow")
    assert found["http://notnet/"][2] is None
    assert found["HTTP://B.ORG:80?x://y"][:2] == ("b.org:80", "")


def _verdicts(spark, rows):
    urls = spark.createDataFrame(rows, "url string, label boolean")
    judged = url_templates.judge_urls(urls, [], [], good="label").collect()
    assert len(judged) == len(rows)
    return {r["url"]: r["verdict"] for r in judged}


def _word(number):
    return "".join(chr(97 + int(digit)) for digit in str(number))


def test_a_small_bad_section_of_a_large_host_is_blocked(spark):
    # Made-up URLs: one of 80 equal sections holds bad pages.
    found = _verdicts(spark, [(f"http://large.example/{_word(s)}/{i}", s != 7) for s in range(80) for i in range(30)])
    assert {url for url, verdict in found.items() if verdict == "block"} == {f"http://large.example/{_word(7)}/{i}" for i in range(30)}


def test_a_bad_section_deep_in_a_path_is_blocked(spark):
    # Made-up URLs: names vary above the section that tells bad pages; a second host has bad pages at every depth.
    rows = [(f"http://deep.example/a/b/c/{_word(i)}/{section}/1", section == "news") for i in range(60) for section in ("spam", "news")]
    rows += [("http://trap.example/w/x/y" + "/z" * i, False) for i in range(1, 31)]
    rows += [(f"http://good.example/{i}", True) for i in range(200)]
    found = _verdicts(spark, rows)
    assert {url for url, verdict in found.items() if verdict == "block"} == {url for url, good in rows if not good}


def test_one_deep_path_adds_no_levels(spark, monkeypatch):
    # Made-up URLs: a labelled path of 1,000 segments on a host with good and bad pages.
    rows = [("a.example", ["x", str(i % 2)], i % 2 == 0) for i in range(40)] + [("a.example", ["y"] * 1000, False), ("b.example", ["z"] * 900, True)]
    stored = []
    monkeypatch.setattr(url_templates, "written", lambda df, name, write=url_templates.written: stored.append(name) or write(df, name))
    found = url_templates.learn_templates(spark.createDataFrame(rows, "host string, segments array<string>, good boolean")).collect()
    assert stored.count("parents") <= 4
    assert {(tuple(r["template"]), r["good"], r["labelled"]) for r in found if len(r["segments"]) == 2} == {(("*", "0"), 20, 20), (("*", "1"), 0, 20)}
