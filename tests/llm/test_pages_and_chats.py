import hashlib
import random

from ambulytics.llm import web_archive
from ambulytics.llm.chat_format import format_conversations, read_back, read_turns
from ambulytics.llm.html_text import extract_main_text, text_blocks
from ambulytics.llm.web_archive import build_index, find_captures, url_key, write_archives


def test_archives_round_trip_through_the_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    same = "<p>" + "é" * 60
    pages = [(k, f"http://site{k % 3}.example.org/{k % 7}", same if k % 4 == 0 else f"page {k}\r\n\r\n") for k in range(1, 40)]
    pages += [(40, None, None), (41, "not an address\n", ""), (42, "http://[bad/", same)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "'x' as digest", "0 as at")
    files = build_index(write_archives(table, scratch), scratch)
    found = {int(r["id"]): r for r in find_captures(table, files, scratch).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        own = found[page]
        assert own["payload_digest"] == hashlib.sha256(data).hexdigest()
        first = html == same and page != 4
        assert (own["record_type"], own["refers_to"]) == (("revisit", "4") if first else ("response", None))
        assert own["payload_bytes"] == (None if first else len(data))
    some = spark.createDataFrame([(pages[0][1],), ("http://absent.example.org/",)], "url string")
    assert {int(r["id"]) for r in find_captures(some, files, scratch).collect()} == {k for k, u, _ in pages if u == pages[0][1]}


def test_keys_sort_by_reversed_host():
    assert url_key("https://Blog.example.com:8080/a?b=1#c") == "com,example,blog:8080)/a?b=1"
    assert url_key(None) == ""


def test_conversations_read_back_whatever_they_say(spark):
    # Made up for the test: texts and roles that imitate the template's own markers.
    bits = ["[INST]", "</s>", " [/INST] ", "<<SYS>>", "<\\/s>", "[\\\\INST]", "[ROLE x]", "[/ROLE]", "é\n", "<", "[", "\\", " ", "[ANSWER] "]
    rng = random.Random(2)
    turns = [
        (c, t, rng.choice(["user", "assistant", "system", "tool]%5D", None]), rng.choice([None, "".join(rng.choices(bits, k=6))]))
        for c in [*range(40), None] for t in range(rng.randrange(1, 9))
    ]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as number")
    formatted = format_conversations(table)
    digests = {r["conv_id"]: r for r in read_back(formatted).collect()}
    for r in formatted.collect():
        own = [(role or "", text or "") for _, role, text in sorted(((t, a, b) for c, t, a, b in turns if c == r["conv"]), key=lambda x: x[0])]
        assert [(role, text) for role, text, _, _ in read_turns(r["formatted"])] == own
        trained = "".join(text for role, text in own if role == "assistant")
        assert digests[r["conv"]]["loss_sha256"] == hashlib.sha256(trained.encode()).hexdigest()
    assert len(digests) == 41
    assert format_conversations(table.limit(0)).count() == 0


def test_main_text_is_what_the_template_leaves(spark):
    def page(k, body, extra=""):
        return (
            f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><a href='/'>Home</a></nav><div class=\"top-banner\">buy {k}</div>"
            f"<p>Made for readers everywhere</p><div class='story'><h1>Title {k} &amp; more</h1>{body}</div>{extra}"
            f"<script>var a = '</p><p>no';</script><div class=comments><p>first! {k}</div><footer>(c) {k}</footer>"
        )

    pages = [(k, "http://a.example.org/x", page(k, f"<p>Body <b>num</b>ber\n {k}<br>goes on {k}<p>and&nbsp;ends {k}.")) for k in range(8)]
    pages += [(8, "http://b.example.org/", "<p>Only one</p><form>name</form>"), (9, None, None), (10, "http://a.example.org", "")]
    found = {r["id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [found[k] for k in range(8)] == [f"Title {k} & more Body number {k} goes on {k} and ends {k}." for k in range(8)]
    assert (found[8], found[9], found[10]) == ("Only one", "", "")
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_wrappers_named_after_a_sidebar_keep_their_article():
    def text(page):
        return " ".join(b.text for b in text_blocks(page))

    for name in ("has-sidebar", "no-sidebar", "content-with-sidebar", "sidebar", "widget"):
        assert text(f'<div class="page {name}"><p>Lead</p><article><p>Story</p></article></div>') == "Lead Story"
    assert text('<div class="has-sidebar"><p>Story</p></div><div class="top-banner">buy</div><div id="ad-12">buy</div>') == "Story"
    assert text("<form><main><p>Story</p></main></form>") == "Story"
    assert text('<article>Story</article><div id="comments"><article>first!</article></div>') == "Story"


def main_texts(spark, pages):
    table = spark.createDataFrame([(k, url, html) for k, (url, html) in enumerate(pages)], "page_id long, url string, html string")
    return [r["text"] for r in extract_main_text(table).orderBy("id").collect()]


def test_headline_and_lead_outside_the_longest_part_are_kept(spark):
    def page(k, tag):
        return f"<body><{tag}><h1>Title {k}</h1><p>Lead {k}</p><div class='entry'><p>{f'Story {k} goes on. ' * 9}</p></div></{tag}></body>"

    found = main_texts(spark, [(f"http://{tag}.example.org/{k}", page(k, tag)) for tag in ("article", "div") for k in range(4)])
    assert found == [f"Title {k} Lead {k} {f'Story {k} goes on. ' * 9}".strip() for k in range(4)] * 2


def test_copies_of_a_page_are_no_template(spark):
    pages = [(url, f"<body><p>Made for readers</p><div><p>Story {k}</p></div></body>") for url in ("http://a.example.org/", None) for k in (0, 0, 0, 0, 0, 1, 2)]
    assert main_texts(spark, pages) == [f"Story {k}" for k in (0, 0, 0, 0, 0, 1, 2)] * 2
    assert main_texts(spark, pages[:5]) == ["Made for readers Story 0"] * 5


def test_lines_that_recur_in_articles_are_not_the_template(spark):
    def page(k):
        summary = "<h2>Summary</h2><p>In short</p>" if k < 6 else ""
        return f"<body><p>Made for readers</p><div class='story'>{summary}<p>Story {k} goes on and on, and then it ends</p></div></body>"

    odd = ("http://a.example.org/lost", "<body><p>Nothing here</p></body>")
    found = main_texts(spark, [*((f"http://a.example.org/{k}", page(k)) for k in range(10)), odd])
    assert found == [f"{'Summary In short ' * (k < 6)}Story {k} goes on and on, and then it ends" for k in range(10)] + ["Nothing here"]


def test_names_of_comments_menus_and_adverts():
    names = "post-comments user-comments reader-comments commentlist main-navigation sidebar-left advertising".split()
    for name in names:
        page = f'<div class="{name}">Other</div><p>Story <span class="ad">buy <a>now</a></span>goes <span class="big">on</span></p>'
        assert " ".join(b.text for b in text_blocks(page)) == "Story goes on"
    assert [b.text for b in text_blocks('<div class="post-header"><h1>Title</h1></div>')] == ["Title"]


def test_template_finds_menus_comments_and_adverts_without_telling_names(spark):
    # No class here is in a list of names, and menus, comments and adverts differ from page to page.
    def page(k, names):
        menu = "".join(f"<li><a href='/{k}/{n}'>Topic {k} {n}</a></li>" for n in range(4))
        comments = "".join(f"<div class='{names[1]}'><p>I think {k} {n}</p></div>" for n in range(3))
        return (
            f"<html><body><div class='{names[0]}'><ul>{menu}</ul></div><div class='{names[2]}'>Buy {k % 3}</div>"
            f"<div class='qq'><h1>Title {k}</h1></div><div class='zz'>{story(k)}</div><div class='kk'>{comments}</div></body></html>"
        )

    def story(k):
        return f"<p>Story {k} begins, and it is longer than all that people say about it below.</p><ul><li>Point {k}</li><li>End {k}</li></ul>" * 2

    text = "Story {0} begins, and it is longer than all that people say about it below. Point {0} End {0}"
    pages = [(f"http://a.example.org/{k}", page(k, ("xx", "yy", "vv"))) for k in range(9)]
    assert main_texts(spark, pages) == [f"Title {k} {text.format(k)} {text.format(k)}" for k in range(9)]
    assert all(word in main_texts(spark, pages[:2])[0] for word in ("Topic", "Buy", "I think"))  # two pages show no template
