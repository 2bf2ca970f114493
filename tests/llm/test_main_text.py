"""Tests that main-text extraction returns complete articles, without boilerplate, from synthetic pages."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.llm.html_blocks import (
    ColumnarPage,
    serialize_pages,
    read_page,
    deserialize_pages,
)
from funnelcast.llm.main_text import (
    BoilerplateRules,
    extract_articles,
    extract_main_text,
    extract_host_texts,
)
from funnelcast.llm.repeats import OWN, SHARED, STOCK, TEMPLATE, suffix_intervals
from tests.llm.samples import replace_random_words, prose, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES = BoilerplateRules()


def random_article(rng):
    return [
        prose(rng, 5),
        *(prose(rng, rng.randint(15, 60)) for _ in range(rng.randint(2, 5))),
    ]


def make_non_semantic_page(blocks, rng):
    """Render a page without semantic markup, with a notice and a rotating ad inside the article."""
    headline, first, *rest = blocks
    return f"""<div class="a1">Welcome to the finest site on the whole wide web</div>
        <div class="b2"><h1>{headline}</h1><p>{first}</p>
        <div class="c3">{prose(Random(rng.randrange(4)), 12)}</div>{"".join(f"<p>{text}" for text in rest)}
        <p>If you liked this, please tell all of your friends about us.</p><div class="d4">Print</div></div>
        <div class="e5"><p>{prose(Random(9), 150)}</p></div>"""


def reference_main_texts(htmls):
    """Compute a host's expected main texts using an inverted index from 8-grams to pages."""
    unique_htmls = list(dict.fromkeys(htmls))
    pages = list(map(read_page, unique_htmls))
    pages_by_ngram = defaultdict(set)
    ngrams_by_block = {}
    for page_idx, page in enumerate(pages):
        stream = []
        for block_idx, block in enumerate(page.blocks):
            slot_markers = [(block.element.slot, [])] * 2
            ngrams_by_block[page_idx, block_idx] = [[] for _ in block.text.split(" ")]
            stream += [
                *slot_markers,
                *zip(block.text.split(" "), ngrams_by_block[page_idx, block_idx]),
                *slot_markers,
            ]
        for start in range(len(stream) - 7):
            ngram, ngram_lists = zip(*stream[start : start + 8])
            pages_by_ngram[ngram].add(page_idx)
            for ngrams in ngram_lists:
                ngrams.append(ngram)

    def find_repeated_blocks(page_subset, min_pages):
        common = {
            ngram
            for ngram, page_ids in pages_by_ngram.items()
            if len(page_ids & page_subset) >= min_pages
        }
        coverage = {
            key: np.mean([not common.isdisjoint(ngrams) for ngrams in word_ngrams])
            for key, word_ngrams in ngrams_by_block.items()
        }
        return {key for key, ratio in coverage.items() if ratio >= 0.8}

    blocks = {key: pages[key[0]].blocks[key[1]] for key in ngrams_by_block}
    repeated = find_repeated_blocks(set(range(len(pages))), 2)
    word_counts = Counter()
    original_word_counts = Counter()
    for key in (key for key in blocks if not blocks[key].is_furniture):
        word_counts[key[0]] += len(ngrams_by_block[key])
        original_word_counts[key[0]] += len(ngrams_by_block[key]) * (
            key not in repeated
        )
    originals = {
        page_idx
        for page_idx in word_counts
        if original_word_counts[page_idx] >= min(max(word_counts[page_idx] / 5, 1), 30)
    }
    shared = find_repeated_blocks(originals, 2)
    template = find_repeated_blocks(originals, max(4, 0.7 * len(originals)))
    shared_flags_by_slot = defaultdict(list)
    for key, block in blocks.items():
        shared_flags_by_slot[block.element.slot] += [key in shared] * len(
            ngrams_by_block[key]
        )
    boilerplate_slots = {
        slot for slot, flags in shared_flags_by_slot.items() if np.mean(flags) >= 0.8
    }
    block_types = dict.fromkeys(blocks, OWN) | dict.fromkeys(shared, SHARED)
    block_types |= {
        key: STOCK for key in shared if blocks[key].element.slot in boilerplate_slots
    }
    block_types |= dict.fromkeys(template, TEMPLATE)
    texts = extract_articles(
        list(map(ColumnarPage.of, pages)), np.array([*block_types.values()])
    )
    return list(map(dict(zip(unique_htmls, texts)).get, htmls))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt;\n\t c&nbsp;d</p><p> <p>in<b>side</b><br>line<br><br>next",
            "a & b! <p> c d\n\ninside line\n\nnext",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><P TITLE="a>b">1 < 2',
            "1 < 2",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Head</h1></header><p>Body<footer>Tags</footer>",
            "Head\n\nBody",
        ),
        (
            '<article><p>Body<span class="ad">Buy</span></p><div id="userComments"><p>A much longer comment</div>',
            "Body",
        ),
        (
            "<main><h1>Head</h1><div><p>Body</p><ul><li>one<li>two</ul></div><form>Your name</form></main>Legal",
            "Head\n\nBody\n\none\n\ntwo",
        ),
        (
            '<form><div class="with-sidebar"><main><p>Body</p><p hidden>No</p></main><aside>Side</aside></div></form>',
            "Body",
        ),
        (
            "<h1>Head</h1><article><p>The long body of it</p></article><article><p>Teaser</p></article>",
            "Head\n\nThe long body of it",
        ),
        (
            '<div><a href="/">Home</a> | <a href="/b">Blog</a></div><div><p>See <a href="/c">this</a> page</p></div>',
            "See this page",
        ),
        ("<article><p>Cut <i>off</p></div></b> in the <a hre", "Cut off\n\nin the"),
        (
            '<article class="post category-social"><h1>Head</h1><p>Body</p></article>',
            "Head\n\nBody",
        ),
        (
            '<h1>Head</h1><div class="entry-content comments-open"><p>The body</p></div>',
            "Head\n\nThe body",
        ),
        (
            '<article><section id="related-work"><p>One</section><section id="discussion"><p>Two</section>'
            '<section id="comments"><p>Nice</section><div class="share-buttons">Share</div></article>',
            "One\n\nTwo",
        ),
        (
            '<p>It closed at <span class="share-price">9.50</span>.',
            "It closed at 9.50.",
        ),
        (
            '<pre>x <span class="hljs-comment"># a</span> <span class="token comment"># b</span></pre>',
            "x # a # b",
        ),
        (
            '<article><p>Sources:</p><ul><li><a href="/a">A paper</a></ul><ul class="tags"><li><a href="/t">Tag</a>',
            "Sources:\n\nA paper",
        ),
        ("no markup at all", "no markup at all"),
        ("<nav>Only a menu</nav>", ""),
    ],
)
def test_extracts_single_page_using_markup(html, text):
    assert extract_host_texts([html], RULES) == [text]


def test_removes_repeated_boilerplate_but_keeps_duplicate_articles_and_quotes():
    rng = Random(6)
    articles, duplicate, quote = (
        [random_article(rng) for _ in range(30)],
        random_article(rng),
        prose(rng, 70),
    )
    for blocks in articles[:10]:
        blocks.append(quote)
    articles += [
        [
            duplicate[0],
            *(replace_random_words(rng, text, 1, 10_000) for text in duplicate[1:]),
        ]
        for _ in range(70)
    ]
    articles += [duplicate] * 20 + [["Short", "Tiny."]]
    assert extract_host_texts(
        [make_non_semantic_page(blocks, rng) for blocks in articles], RULES
    ) == list(map("\n\n".join, articles))
    assert (
        "tell all of your friends"
        in extract_host_texts([make_non_semantic_page(articles[0], rng)], RULES)[0]
    )


def test_extracts_every_row_of_sharded_host(frame):
    rng = Random(7)
    articles = [random_article(rng) for _ in range(400)]
    long_text = prose(rng, 450_000)
    rows = [
        (n, f"https://me@Big.example.org:80/{n}", make_non_semantic_page(blocks, rng))
        for n, blocks in enumerate(articles)
    ]
    edge_cases = [
        (None, None, None),
        (500, "?", ""),
        (501, None, "<p>Twice"),
        (501, None, "<p>Twice"),
        (502, "", f"<p>{long_text}"),
        (503, "//big.example.org", f"<p>{long_text}"),
    ]
    texts = [
        *map("\n\n".join, articles),
        "",
        "",
        "Twice",
        "Twice",
        long_text,
        long_text,
    ]
    pages = with_clashing_columns(frame(PAGES_SCHEMA, rows + edge_cases))
    actual = extract_main_text(pages, rules=BoilerplateRules(shard_pages=100)).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        [(*row[:2], text) for row, text in zip(rows + edge_cases, texts)], key=repr
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "rules",
    [RULES, BoilerplateRules(shard_pages=20), BoilerplateRules(shard_bytes=60_000)],
)
def test_detects_boilerplate_across_shards_of_large_host(frame, rules):
    rng = Random(11)
    articles = [[prose(rng, 5), prose(rng, 60), prose(rng, 40)] for _ in range(600)]
    # Each ad appears on only two pages of the host.
    ads = [prose(rng, 12) for _ in range(300)] * 2
    pages_with_ads = [
        f'<div><h1>{headline}</h1><p>{first}</p><div class="c3">{ad}</div><p>{last}</div>'
        for ad, (headline, first, last) in zip(ads, articles)
    ]
    duplicate = random_article(rng)
    mixed = [
        random_article(rng) + [articles[n % 9][1]] * (n < 20) for n in range(150)
    ] + [duplicate] * 40
    mixed += [
        [replace_random_words(rng, text, 1, 10_000) for text in duplicate]
        for _ in range(100)
    ]
    malformed = [
        "".join(rng.choices(FRAGMENTS + ["word "] * 10, k=rng.randrange(40)))
        for _ in range(300)
    ]
    hosts = {
        "a.example": pages_with_ads,
        "b.example": [make_non_semantic_page(blocks, rng) for blocks in mixed],
    }
    hosts |= {None: [*malformed, None], "empty.example": [None] * 300}
    rows = [
        (n, url, html) for url, htmls in hosts.items() for n, html in enumerate(htmls)
    ]
    actual = extract_main_text(
        frame(PAGES_SCHEMA, rows).repartition(5), rules=rules
    ).collect()
    texts = {
        url: [row.text for row in sorted(row for row in actual if row.url == url)]
        for url in hosts
    }
    assert texts["a.example"] == list(map("\n\n".join, articles))
    assert texts == {
        url: extract_host_texts(htmls, RULES) for url, htmls in hosts.items()
    }
    assert texts == {url: reference_main_texts(htmls) for url, htmls in hosts.items()}
    assert [
        row.text
        for row in extract_main_text(frame(PAGES_SCHEMA, rows[-300:])).collect()
    ] == [""] * 300


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(2, 11))
def test_suffix_intervals_match_sorted_suffixes(tokens, depth):
    prefixes = [tuple(tokens[start : start + depth]) for start in range(len(tokens))]
    assert suffix_intervals(np.array(tokens), depth).tolist() == list(
        map(sorted(set(prefixes)).index, prefixes)
    )


TAGS = "p div article main h1 li td tr span a nav form html body br".split()
FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    '<div class="ad">',
    "<!--",
    "<",
    "&",
    "a b",
    " ",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + ["word "] * 10), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(htmls):
    assert extract_host_texts(htmls, RULES) == reference_main_texts(htmls)
    serialized = serialize_pages(map(read_page, htmls))
    assert (
        serialize_pages(columnar.page() for columnar in deserialize_pages(serialized))
        == serialized
    )
    for text in extract_host_texts(htmls, RULES):
        assert not text or all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )
