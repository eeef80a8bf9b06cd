"""Text extraction from small pages that are made up for the test."""

from tracecraft.llm.html_text import best_container, extract_text, read_page, text_at

AROUND = "<nav><ul><li><a href=/a>Menu</a></ul></nav>{}<footer>&copy; Foot<p>more"


def texts(spark, pages):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, path string")
    return {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(rows).collect()}


def test_surroundings_are_left_out_and_blocks_are_joined(spark):
    body = (
        '<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
        + AROUND.format(
            '<div class="ad-slot">Buy</div><div id=cookie-notice>We use cookies</div><!-- <p>gone</p> -->'
            "<article><header><h1>A &amp; B &am</h1></header><p>One\n  two<br>three <b>bold<i>er</i><p>1 < 2 &lt;p&gt; &quot;x&quot;"
            "<form><input><p>Mail</form><div class='user comments'><p>First!</div><ul><li>x<li>y</ul></article>"
            "<aside>Side</aside>"
        )
    )
    assert texts(spark, [(1, "http://a.com/1", body, "x")])[1] == (
        want := 'A & B &am\nOne two three bolder\n1 < 2 <p> "x"\nx\ny', len(want))


def test_host_consensus_finds_the_text_of_a_page_with_little_of_it(spark):
    page = '<body class="has-sidebar"><div class="box{}">{}</div><div class="post p{}"><h2>T{}</h2><p>{}</div>'
    pages = [(i, "http://Big.example/x", page.format(i, "short", i, i, "long text " * 20), None) for i in range(9)]
    pages.append((9, "http://big.example/y", page.format(9, "an unmarked note that is much longer than the post", 9, 9, "brief"), None))
    found = texts(spark, pages)
    assert found[9][0] == "T9\nbrief"
    assert found[3][0].startswith("T3\nlong text long")


def test_pages_without_an_article_element(spark):
    page = (
        '<body><div id="siteHeader"><h2>Site</h2></div><div class="wrap"><div class="post"><div class="post-header"><h1>Title</h1></div>'
        '<h1>Second title</h1><div class="entry"><p>{}</p></div></div><div class="side-bar">Side</div></div>'
    )
    main = "<body><div class='header'>Site</div><main><h1>Title</h1><section class=a>Brief</section><section class=b>{}</section></main>"
    comments = "<body><article class='post has-comments'><p>{}</p><article id=c1 class='comment'>First!</article></article>"
    long = "long text " * 20
    found = texts(spark, [(i, f"http://{i}.com/", p.format(long), None) for i, p in enumerate((page, main, comments))])
    assert [found[i][0] for i in range(3)] == [
        f"Title\nSecond title\n{long.strip()}", f"Title\nBrief\n{long.strip()}", long.strip()]


def test_odd_pages(spark):
    pages = [
        (1, None, None, None), (2, "", "", None), (3, "http://a/", "plain text &eacute;", None),
        (4, "http://a/", "<body><nav>only a menu</nav>", None), (5, "http://a/", "<div <p>x</p></div></b></section>", None),
        (6, "http://b/", "<article><p>" + "word " * 50_000 + "</article>", None), (6, "http://b/", "<article>again</article>", None),
        (7, "http://c/", "<article><p>cut off <b", None), (8, "http://d/", "<article>a<!-- never ends", None),
    ]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, path string")
    found = sorted((r["page_id"], r["text"][:11]) for r in extract_text(rows).collect())
    assert found == [(1, ""), (2, ""), (3, "plain text "), (4, ""), (5, "x"), (6, "again"), (6, "word word w"), (7, "cut off"), (8, "a")]
    assert extract_text(rows.limit(0)).count() == 0


def main_text(html):
    containers, blocks = read_page(html)
    return text_at(containers, blocks, containers[best_container(containers)].path)


def test_wrappers_named_like_surroundings_keep_the_text():
    long = ("long text " * 20).strip()
    side = "<div class='sidebar'>Side</div>"
    for wrapper in ("content-sidebar-wrap", "article-with-sidebar", "search"):
        for tag in ("main", "article", "div"):
            if (wrapper, tag) not in (("search", "article"), ("search", "div")):
                assert main_text(f"<body><div class='{wrapper}'><{tag}><p>{long}</p></{tag}>{side}</div>") == long, (wrapper, tag)


def test_comments_stay_out_however_long_they_are():
    comments = "<div class='comments'><article class='comment'><p>" + "I say " * 90 + "</article></div>"
    assert main_text(f"<body><div class=post><p>Brief</div>{comments}") == "Brief"
    assert main_text(f"<body><div class='content-sidebar-wrap'><main><p>Brief</p>{comments}</main></div>") == "Brief"


def test_text_around_the_largest_container_is_kept():
    first, more = ("first " * 30).strip(), ("more " * 90).strip()
    whole = f"Title\n{first}\n{more}"
    inner = f"<h2>Title</h2><p>{first}</p><div class='more'>{more}</div>"
    assert main_text(f"<body><div class='note'>Note</div><div class='post'>{inner}</div>") == whole
    assert main_text(f"<body><div class='post'><div class='ad'>Buy</div><div>{inner}</div></div>") == whole
    assert main_text(f"<body><nav>Menu</nav>{inner}") == whole


def test_a_form_around_the_page_is_no_surroundings():
    long = ("long text " * 20).strip()
    for inner in (f"<div class=post><p>{long}</p></div>", f"<article><p>{long}</p></article>"):
        assert main_text(f"<body><form action=/x><nav>Menu</nav>{inner}<input><button>Send</button></form>") == long
    assert main_text(f"<body><div class=post><p>{long}</p></div><form><p>Write to us</p></form>") == long


def test_topics_in_an_article_are_no_surroundings():
    text = "<section class='{}'><p>Part</p></section>"
    page = "<body><article><p>Start</p>{}</article>"
    for name in ("related-work", "social-science", "search-algorithms"):
        assert main_text(page.format(text.format(name))) == "Start\nPart", name
    for name in ("related-posts", "share-buttons", "comment-list", "kommentare"):
        assert main_text(page.format(text.format(name))) == "Start", name
