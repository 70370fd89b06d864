import time

from affinity.llm import site_style


def test_boilerplate_is_left_out_by_markup_and_by_repetition(spark):
    # Made-up pages: a notice without telling markup repeats on every page of the site.
    pages = [(i, "http://site.example/p", f"<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div>Read our terms first</div>"
              f"<article><h1>Story {i}</h1><p>Text &amp; <b>bo</b>ld of\n story {i}<br>next<p>more about {i * 7}</article>"
              f"<div class='comments'>first!</div><script>var x='<p>no</p>'</script><footer>&copy;") for i in range(30)]
    pages += [(100, "http://one.example/", "<p>Only page</p>"), (101, None, None), (102, "x", ""), (103, "http://b.example/", "1 < 2 &lt;b&gt;")]
    found = {r["page_id"]: r["text"] for r in site_style.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert found[3] == "Story 3 Text & bold of story 3 next more about 21"
    assert (found[100], found[101], found[102], found[103]) == ("Only page", "", "", "1 < 2 <b>")


def test_a_site_that_repeats_one_page_keeps_its_text(spark):
    pages = spark.createDataFrame([("http://c.example/", "<p>Same text</p>", 1)] * 20, "url string, html string, text int")
    assert {r["text"] for r in site_style.extract_text(pages).collect()} == {"Same text"}


def test_an_article_stays_whatever_the_names_around_it():
    # Made-up pages: names that elsewhere mean boilerplate, on the elements that hold the article.
    around = ["<body class='right-sidebar'>{}</body>", "<main class='no-comments'>{}</main>", "<article class='widget'>{}</article>",
              "<html class='no-ads'><head><body id='search'>{}", "<form id='page'><main>{}</main></form>",
              "<div class='with-sidebar'><article>{}</article><div class='sidebar'>Links</div></div>"]
    for page in around:
        blocks, _ = site_style.page_blocks(page.format("<p>Story</p><div class='ad'>Buy</div><p>End</p>"))
        assert [text for _, text in blocks] == ["Story", "End"], page
    assert site_style.page_blocks("<aside><article>Teaser</article></aside><div class='menu'>Home</div>")[0] == []


def test_copies_of_one_page_do_not_cost_other_pages_their_text(spark):
    # Made-up site: nearly all rows are copies of one page; the others have a list besides their paragraph.
    pages = [(i, "http://d.example/", "<p>Copied text</p>") for i in range(600)]
    pages += [(1000 + i, "http://d.example/", f"<p>Story {i}</p><ul><li>Point {i}</li></ul>") for i in range(12)]
    found = {r["page_id"]: r["text"] for r in site_style.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert len(found) == len(pages)
    assert found[0] == "Copied text"
    assert [found[1000 + i] for i in range(12)] == [f"Story {i} Point {i}" for i in range(12)]


def test_a_notice_among_an_articles_own_elements_is_removed(spark):
    # Made-up pages: the notice has the same elements around it as the unique texts beside it.
    pages = [(i, "http://e.example/", f"<article><p>Story {i}</p><p>Read our terms</p><p>End {i}</p></article>") for i in range(30)]
    pages += [(100 + i, "http://f.example/", f"<div>Read our terms</div><div>Story {i}</div>") for i in range(30)]
    pages += [(200 + i, "http://g.example/", f"<p>Story {i}</p><p>Quoted by {'some' if i % 3 == 0 else i}</p>") for i in range(30)]
    found = {r["page_id"]: r["text"] for r in site_style.extract_text(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert found[7] == "Story 7 End 7"
    assert found[107] == "Story 7"
    assert found[203] == "Story 3 Quoted by some"


def test_comments_and_related_links_go_even_if_marked_as_articles():
    # Made-up pages: readers' comments, longer than the article itself, and teasers of other articles.
    comments = "<div id=comments><ol><li><article><p>First!</article><li><article class=comment><p>" + "I disagree. " * 50 + "</article></ol></div>"
    page = "<main><article><h1>Title</h1><p>Story</article>" + comments + "<section class='related-posts'><article><p>Next</article></section></main>"
    assert [text for _, text in site_style.page_blocks(page)[0]] == ["Title", "Story"]
    wrapped = "<div class='site with-sidebar'><article><p>Story</article>" + comments + "<div class=sidebar>Links</div></div>"
    assert [text for _, text in site_style.page_blocks(wrapped)[0]] == ["Story"]


def test_most_of_the_text_stays_whatever_its_container_is_called():
    # Made-up page: a blog that puts an article's category into its class.
    page = "<div class='menu'>Home</div><div class='post category-social'><p>Story<div class='share'>Share this</div><p>End</div>"
    assert [text for _, text in site_style.page_blocks(page)[0]] == ["Story", "End"]


def test_time_grows_with_the_length_of_badly_nested_pages():
    def seconds(page):
        started = time.process_time()
        site_style.page_blocks(page)
        return time.process_time() - started

    for part in ("<div class=a>x", "<div>x</span></p>", "<li><p>x</div>"):
        assert seconds(part * 40_000) < 40 * max(seconds(part * 4_000), 0.02), part
