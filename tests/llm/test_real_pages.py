"""Main text of pages as they are in the wild, and verdicts on hosts that link to large ones. All pages are made up."""

import random

import pytest

from tessera.llm import main_text, url_filter

STORY = "A long enough paragraph that tells what happened, when and to whom."


@pytest.fixture(scope="module")
def model(spark):
    return main_text.train_model(spark)


@pytest.mark.parametrize("page,text", [
    (f'<article class="post hentry category-social comments-open"><p>{STORY}</p></article>', STORY),
    (f'<article class="post has-sidebar"><p>{STORY}</p><div class="comment-list"><p>{STORY}</p></div></article>', STORY),
    (f'<body class="has-sidebar"><div class="post no-comments"><h1>Title</h1><p>{STORY}</p></div></body>', f"Title {STORY}"),
    (f"<article><p>{STORY}</p><button>Share<p>{STORY}</p></article>", f"{STORY} {STORY}"),
    (f"<article><p>{STORY}</p><noscript><p>{STORY}</p></article>", f"{STORY} {STORY}"),
    (f"<article><noscript><div>No</div> scripts</noscript><p>{STORY}</p></article>", STORY),
    (f"<article><p>{STORY} <math><mi>a</mi><mo>=</mo><mn>2</mn></math></p></article>", f"{STORY} a=2"),
    (f"<article><![x <p>{STORY}</p><![foo[ ]]><p>{STORY}</p></article>", f"{STORY} {STORY}"),
], ids=["states", "sidebar", "body", "button", "noscript", "closed noscript", "formula", "marked section"])
def test_text_is_kept(model, page, text):
    assert main_text.main_text(page, model) == text


def test_damaged_pages_never_stop_the_work(model):
    draw = random.Random(4)
    pages = [*main_text.LABELLED_PAGES, "<![CDATA[x]]><!DOCTYPE html><?php x ?><!-- a --!><a b='<'>&#x;&#99999999999;&amp</a></>"]
    for _ in range(3000):
        page = list(draw.choice(pages))
        for _ in range(draw.randrange(1, 12)):
            place = draw.randrange(len(page))
            page[place:place + draw.choice([0, 1, 5, 40])] = draw.choice(["<", ">", "<!", "<![", "<![a[", "</", "<?", "'", '"', "&#", "\0", "]]>", "<svg>", "--"])
        assert isinstance(main_text.main_text("".join(page), model), str)


def test_link_to_a_large_mostly_allowed_host_blocks_nobody(spark):
    link = "<a href='//{}/'>x</a>"
    rows = [(i, f"http://big.com/fr/{i}", "") for i in range(200)] + [(300, "http://big.com/de/1", "")]
    rows += [(301, "http://fan.net/", link.format("big.com")), (302, "http://friend.net/", link.format("fan.net"))]
    rows += [(i, f"http://bad{i}.com/de/", "") for i in range(400, 403)]
    rows += [(500, "http://farm.net/", "".join(link.format(f"bad{i}.com") for i in range(400, 403)) + link.format("fan.net"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["id"]: r["verdict"] for r in url_filter.judge_urls(pages, url_filter.PAGE_RULES).collect()}
    assert (found[301], found[302], found[500]) == ("allow", "allow", "block")
