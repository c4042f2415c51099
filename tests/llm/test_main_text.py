"""Main text of made-up pages whose body is known."""

from __future__ import annotations

import html
import random
from dataclasses import replace

import pytest

from questline.llm import main_text as mt

BODY = "A paragraph of the body that is long enough to be told from teasers and menus by its length alone."


@pytest.mark.parametrize("name", ["elementor-widget", "content has-sidebar", "widget", "post-content no-comments"])
def test_body_under_a_doubtful_name_is_kept(name):
    paragraphs = f"<p>{BODY}</p><p>Short.</p><p>{BODY}</p>"
    page = f'<nav>Home</nav><div class="{name}">{paragraphs}<div class="sidebar"><p>Beside.</p></div></div><footer>x</footer>'
    assert mt.main_text(page) == f"{BODY}\nShort.\n{BODY}"


def test_parts_of_a_body_under_the_same_name_are_kept():
    part = '<div class="builder-widget"><p>{}</p></div>'
    page = "".join(part.format(text) for text in (BODY, "Short.", BODY)) + f'<div class="comments"><p>{BODY}</p></div>'
    assert mt.main_text(page) == f"{BODY}\nShort.\n{BODY}"


def test_long_comments_do_not_replace_an_article():
    comments = "".join(f'<article class="comment"><p>{BODY}</p></article>' for _ in range(4))
    page = f'<article><h1>T</h1><p>{BODY}</p></article><div class="comments">{comments}</div>'
    assert mt.main_text(page) == f"T\n{BODY}"


def test_lone_teaser_beside_a_body_is_left_out():
    teaser = "<article><h3><a href=x>Teaser</a></h3><p>Another story that you may like to read next, in few words.</p></article>"
    assert mt.main_text(f"<div><p>{BODY}</p><p>{BODY}</p></div>{teaser}") == f"{BODY}\n{BODY}"


def test_links_after_the_text_of_an_article_are_cut():
    links = "".join(f"<li><a href=x>More {i}</a></li>" for i in range(5))
    assert mt.main_text(f"<article><h1>T</h1><p>{BODY}</p><ul>{links}</ul></article>") == f"T\n{BODY}"


def test_lengths_decide():
    lines = mt.page_lines(f"<article><h1>T</h1><p>{BODY}</p></article>")
    assert mt.dense_lines(lines) == ["T", BODY]
    assert mt.dense_lines([replace(line, weight=0) for line in lines]) == []


def test_known_texts_come_back_from_random_pages():
    rng = random.Random(8)
    words = ["stone", "bridge", "a<b", "&", "über", "x", "river,", "“so”", "end."]
    around = ["<nav><a href=x>Home</a></nav>", '<div class="ad">Buy this.</div>', "<aside><p>See also</p></aside>", "<!-- <p>no</p> -->"]
    for _ in range(300):
        blocks = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(rng.randrange(2, 9))]
        written = ["".join(f"<i>{html.escape(w)}</i>\n " if rng.random() < 0.1 else html.escape(w) + " " for w in b.split()) for b in blocks]
        tags = [rng.choice(["p", "li", "h2", "blockquote"]) for _ in blocks]
        inside = "".join(f"<{t}>{b}</{t}>" + rng.choice(["", "", "<script>var p='<p>';</script>"]) for t, b in zip(tags, written))
        page = f"{rng.choice(around)}<article>{inside}</article>{rng.choice(around)}<footer>&copy; me</footer>"
        assert mt.main_text(page) == "\n".join(blocks)


def test_no_pages(spark):
    assert mt.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
