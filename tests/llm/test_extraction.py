import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lockstep.llm import jobs
from lockstep.llm.extraction import ContentModel, max_sum_span, train_content_model
from lockstep.llm.tables import PAGES
from tests.llm.corpus import random_text, table

# These pages are synthetic test data.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><div id="cookieNotice">We use cookies.</div>
<ul class="top"><li><a href="/">Home</a><li><a href="/a?x>y">About us</a></ul>
<{box}><h2>{title}</h2><p>{first}<div class="ad-slot"><p>Buy now</p></div><p>{second}</p>
<form><label>Your mail</label><input></form><p>End.</p><section class="comments"><p>{rant}</p></section></{box}>
<div class="rail"><div class="blurb">{blurb}</div></div><aside>{rant}</aside><footer>&copy; Site</footer>"""


def page(seed, container_tag):
    lengths = {"title": 5, "first": 40, "second": 30, "rant": 200, "blurb": 15}
    parts = {
        name: random_text(f"{seed} {name}", n_words)
        for name, n_words in lengths.items()
    }
    return PAGE.format(
        box=container_tag, **parts
    ), "{title}\n{first}\n{second}\nEnd.".format(**parts)


@pytest.fixture(scope="module")
def model(spark):
    training_pages = [page(seed, "article")[:1] for seed in range(40)]
    return train_content_model(
        table(spark, "html string", [(None,), *training_pages], "text")
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_sum_span_matches_brute_force(scores):
    start, stop = max_sum_span(scores)
    assert sum(scores[start:stop]) == max(
        sum(scores[a:b]) for a in range(13) for b in range(13)
    )


@pytest.mark.parametrize("box", ["article", "main", "div"])
def test_extracts_unseen_pages_with_and_without_semantic_tags(model, box):
    for markup, text in (page(seed, box) for seed in range(100, 110)):
        assert model.extract(markup) == text


TITLE, FIRST, SECOND, RANT = (
    random_text(seed, n_words) for seed, n_words in enumerate((6, 60, 40, 150))
)
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = f"<h1>{TITLE}</h1>{BODY}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Page {n}</a> &middot;</li>' for n in range(5))
    + "</ul>"
)
LAYOUTS = {
    "a wrapper named after its sidebar": f'<div class="has-sidebar"><div>{ARTICLE}</div><aside>{RANT}</aside></div>',
    "an article named after its topic": f'<article class="post tag-social"><h2>{TITLE}</h2>{BODY}</article>',
    "a form around the page": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "a wordy form": f"<div>{ARTICLE}</div><form><h2>Write to us</h2><p>{RANT}<p>Name<input></form>",
    "menus without a name": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{LINKS}</table>",
    "a longer article without the headline": f"<article>{ARTICLE}</article><div><article><p>{RANT}</article></div>",
    "remarks inside the article": f"<article>{ARTICLE}<section><article><p>{RANT}</article></section></article>",
    "an article wrapped in another": f"<article><article><h2>{TITLE}</h2>{BODY}</article></article>",
    "a list of comments": f'<div>{ARTICLE}</div><ol class="commentlist"><li>{RANT}</ol>',
    "a headline above the article": f"<main><h1><b>{TITLE}</b></h1><article>{BODY}</article></main>",
    "a headline above the content": f'<div><h1>{TITLE}</h1><div class="entry-content">{BODY}</div></div>',
    "a site name above the article": f"<div><h1>Site</h1><article><h2>{TITLE}</h2>{BODY}</article></div>",
    "a site header inside the wrapper": f'<div id="main-wrapper"><header>Our motto</header><div>{ARTICLE}</div></div>',
    "a dialog": f'<div role="dialog"><p>{RANT}</p></div><div>{ARTICLE}</div>',
    "an icon": f'<article><h1>{TITLE}</h1><svg><title/><path d="M0 0"/></svg>{BODY}</article>',
    "a list of choices": f"<article><h1>{TITLE}</h1><select><option>a<option>b</select>{BODY}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(model, layout):
    assert (
        model.extract(f"<html><body>{LAYOUTS[layout]}</body></html>")
        == f"{TITLE}\n{FIRST}\n{SECOND}"
    )


def test_untrained_model_includes_unlabelled_sidebar():
    markup, text = page(1, "div")
    assert (
        ContentModel()
        .extract(markup.replace('blurb">', f'blurb">{random_text(1, 9)} '))
        .startswith(f"{text}\n")
    )


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<article><p>a &amp;\n b&nbsp;&#233; &lt;p&gt;<br>c<b>d</b>e <i>f</i></article>",
            "a & b é <p>\ncde f",
        ),
        (
            '<ARTICLE><script>"</p></article>"</script><!-- <p>no --><P>1 < 2 > 0',
            "1 < 2 > 0",
        ),
        (
            "<form><main><p>kept text</p><p hidden>no<p style='display: none'>no<p>more</main></form>",
            "kept text\nmore",
        ),
        (
            "<article><header><h1>Head line</h1></header><p>Body</p><footer>Tags</footer></article>",
            "Head line\nBody",
        ),
        (
            '<article><pre><code>x <span class="token comment"># why</span></code></pre></article>',
            "x # why",
        ),
        (
            '<article><p>a<h2 id="related-work">Related work</h2><p>b<h2 id="comments">Comments',
            "a\nRelated work\nb",
        ),
        (
            "<article><p>before <svg><g><path/></g></svg> after</article>",
            "before after",
        ),
        (
            "<article><p>See<ul><li><a>one</a><li><a>two</a><li><a>three</a></ul><p>End.",
            "See\none\ntwo\nthree\nEnd.",
        ),
        (LINKS, ""),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='x", "cut off"),
        (f"<p>a &#{'9' * 5000};", "a �"),
        ("<nav>only a menu</nav></div></p><!-- never closed", ""),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        ("", ""),
    ],
    ids=range(15),
)
def test_handles_edge_case_markup(model, markup, text):
    assert model.extract(markup) == text


TAG_NAMES = "a article b br code div form h1 h2 header li main nav p path select svg td ul".split()
TAGS = [
    tag
    for name in TAG_NAMES
    for tag in (f"<{name}>", f"</{name}>", f"<{name}/>", f'<{name} class="post">')
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(TAGS) | st.none(), max_size=40))
def test_arbitrary_markup_yields_subsequence_of_input_words(model, parts):
    indices = list(
        map(
            int,
            model.extract(
                "".join(part or f" {n} " for n, part in enumerate(parts))
            ).split(),
        )
    )
    assert indices == sorted(set(indices)) and not any(parts[n] for n in indices)


def test_untrained_model_handles_null_duplicate_and_long_pages(spark):
    untrained = train_content_model(table(spark, "html string", []))
    long_text = random_text(1, 100_000)
    pages = table(spark, "html string", [(None,), (None,), (f"<p>{long_text}",)])
    assert sorted(
        text for (text,) in pages.select(untrained.main_text("html")).collect()
    ) == ["", "", long_text]


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    actual = {row.page_id: row for row in jobs.page_texts(spark, corpus_dir).collect()}
    for page_id, url, markup in PAGES.load(spark, corpus_dir).collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert tuple(actual[page_id]) == (page_id, url, text, len(text))
