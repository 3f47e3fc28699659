"""URL rules and main text on hand-made pages."""

from cohortlens.llm import url_rules as ur
from cohortlens.llm.main_text import extracted, main_text

PAGES = "page_id long, url string, html string, host int, text int"


def test_rules(spark):
    rules = [ur.host_rule(*r) for r in [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]]
    rules.append(ur.word_rule("ads"))
    want = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/1?x=/y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://x.com": ("x.com", "", None, "allow"),
        "https://x.net/es/#top": ("x.net", "/es/", "net/es/", "block"),
        "https://x.net/ES/": ("x.net", "/ES/", None, "allow"),
        "https://ads.x.org/p": ("ads.x.org", "/p", None, "block"),
        "https://ads.x.com/p": ("ads.x.com", "/p", "com/", "allow"),
        "https://loads.org?a://b.com/": ("loads.org", "", None, "allow"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    urls = [*want, "http://a.example.com/en/1"]
    pages = spark.createDataFrame([(k, u, "", 1, 1) for k, u in enumerate(urls)], PAGES)
    table = spark.createDataFrame(rules, ur.RULE_SCHEMA)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in ur.judged(pages, table).collect()}
    assert got == {k: want[u] for k, u in enumerate(urls)}
    assert ur.judged(pages.limit(0), table).count() == 0
    assert {r.verdict for r in ur.judged(pages, table.limit(0)).collect()} == {"allow"}


def test_marked_article():
    page = ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use the cookies</div>"
            "<article><header><h1>Head &amp; line</h1></header><p>One<b>two</b>\n three<br>four<div class=ad>Buy the thing</div><p>&#233;&nbsp;end."
            "<section class=comments><p>First!</p></section></article><aside>Side</aside><form>Mail <input></form><footer>&copy; x</footer>")
    assert main_text(page) == "Head & line Onetwo three four é end."


def test_linked_parts_of_an_article():
    long = "the cat and the dog went to the house of the old man and it was in the end as good as that"
    menu = "<ul><li><a href=1>Start</a><li><a href=2>More</a><li><a href=3>Log in</a></ul>"
    page = (f"<body><article><h1><a href=/1>A headline</a></h1>{menu}<p class=notice-period>Three months.</p><p>{long}</p><ul><li>One<li><a href=/2>Two</a></ul>"
            "<p class='share-price'>Five euros.</p><div class='ad-slot-2'>Buy</div><div class=cookie-notice>Fine</div><ul class=nav-links><li><a href=1>A</a></ul></article>")
    assert main_text(page) == f"A headline Three months. {long} One Two Five euros."


def test_unmarked_page_goes_by_its_blocks():
    long = "the cat and the dog went to the house of the old man and it was in the end as good as that"
    page = f"<body><ul><li><a href=1>Start</a><li><a href=2>More</a></ul><div>{long}</div><div>Short one.</div><div>{long}</div><div><a href=3>Next page</a></div>"
    assert main_text(page) == f"{long} Short one. {long}"


def test_wrappers_are_no_frames():
    long = "the cat and the dog went to the house of the old man and it was in the end as good as that"
    menu, notes = "<nav><a href=1>Start</a> Menu</nav>", f"<section class=comments><article>First! {long}</article></section>"
    for start, end in (("<form>", "</form>"), ("<div class='has-sidebar'>", "</div>"), ("<div class='page no-comments'>", "</div>"), ("<div id=header-layout>", "</div>")):
        for body in (f"<article><p>{long}</p><div class=ad>Buy</div></article>", f"<main>{long}</main>", f"<div>{long}</div>"):
            assert main_text(f"<body>{start}{menu}{body}{notes}<aside>Side</aside>{end}<footer>x</footer>") == long
    assert main_text(f"<div class=comments-open>{menu}<article>{long}</article></div>") == long
    # Comments and teasers stay out, however long.
    assert main_text(f"<div>{long}</div>{notes * 9}<div class=related><article>Read more</article></div>") == long


def test_unmarked_pages_in_other_languages():
    texts = ["Старый дом стоял на берегу реки " * 5, "Το παλιό σπίτι ήταν κοντά στο ποτάμι " * 5, "كان البيت القديم قريبا من النهر " * 5,
             "오래된 집은 강가에 서 있었다 " * 5, "Stary dom stał nad brzegiem rzeki " * 5, "古い家は川のほとりに立っていた。" * 5]
    notice = "we use the best of what is in the house and on the table for you and it is good to be with us"
    for text in map(str.strip, texts):
        assert main_text(f"<ul><li><a href=1>1</a></ul><h1>777</h1><div>{text}</div><div><a href=2>2</a></div>") == f"777 {text}"
    assert main_text(f"<div>{texts[0]}</div><div><a href=2>2</a></div><div>{notice}</div>") == f"{texts[0]}{notice}"


def test_odd_pages(spark):
    pages = [(1, "u", None, 1, 1), (2, None, "", 1, 1), (3, "u", "plain words", 1, 1), (3, "u", "plain words", 1, 1), (None, "u", "<p>cut &am", 1, 1), (5, "u", "<!-- open <p>x", 1, 1), (6, "u", "<p>a</p>" * 100_000, 1, 1)]
    got = extracted(spark.createDataFrame(pages, PAGES)).collect()
    assert len(got) == len(pages) and all(r.n_chars == len(r.text) for r in got)
    assert sorted(r.text for r in got if r.page_id in (1, 2, 3)) == ["", "", "plain words", "plain words"]
