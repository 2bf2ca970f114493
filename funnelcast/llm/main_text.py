"""Extract the main text of web pages by removing content that is repeated across a host's pages.

A suffix array over a host's pages finds long repeated substrings. Blocks covered by them are site template and are
dropped; text unique to a page is kept and used to locate its article. Repetition cannot detect reader comments, or
the menus of a single-page host, so blocks that the markup identifies as boilerplate are dropped too.

Each page is parsed once, in the scan stage. A host that is too large for one task is split into shards whose suffix
arrays are merged, so all counts cover the whole host.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.functions.sql import aliased_columns
from funnelcast.llm.batches import groups, lengths_to_offsets, slices
from funnelcast.llm.host_repeats import ShardPages, classify_shards
from funnelcast.llm.html_blocks import (
    PARAGRAPH_TAGS,
    Block,
    Element,
    ColumnarPage,
    Page,
    serialize_pages,
    read_page,
)
from funnelcast.llm.lookups import fingerprint, get_column_type
from funnelcast.llm.repeats import (
    OWN,
    STOCK,
    TEMPLATE,
    BoilerplateRules,
    classify_host_blocks,
)
from funnelcast.operators.joins import join_lookup
from funnelcast.runtime import Batches, map_batches, stored, union_all

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"
# Sentinel host for null URLs; it cannot collide with a real hostname.
_NO_URL = "/"
_LIST_AND_TABLE_TAGS = PARAGRAPH_TAGS | set(
    "ul ol dl table thead tbody tr td th section".split()
)


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    rules: BoilerplateRules = BoilerplateRules(),
) -> DataFrame:
    """Return each page's id, URL and ``text``: its article blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. Pages are parsed in
    full, even if long or malformed. Null or empty HTML, or a page without an article, yields an empty string. Pages
    without a URL are treated as one host. Every input row produces an output row, including duplicates and null ids,
    but identical pages count once toward repetition. Other columns are ignored. Empty input yields empty output.
    """
    pages_df = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).cast("string").alias("url"),
        F.make_valid_utf8(F.col(html_column).cast("string")).alias("html"),
    ).withColumn(
        "site",
        fingerprint(
            F.coalesce(
                F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(_NO_URL)
            )
        ),
    )
    sharded_df = _assign_shards(
        pages_df.withColumn("page", fingerprint("site", "html")), rules
    )

    def extract_hosts(batches: Batches) -> Batches:
        for host_batches in groups(batches, "site"):
            shard = ShardPages.of(host_rows := pa.concat_batches(list(host_batches)))
            yield _with_texts(
                host_rows, shard, classify_host_blocks(shard.pages, rules)
            )

    def extract_shard(shard: pa.Table, labels: np.ndarray) -> pa.Table:
        return _with_texts(shard, ShardPages.of(shard), labels)

    schema = f"id {get_column_type(pages_df, 'id')}, url string, text string"
    small_hosts_df = _parse_html_column(sharded_df.filter("n_shards = 1"))
    large_hosts_df = _parse_html_column(sharded_df.filter("n_shards > 1"))
    return union_all(
        map_batches(
            small_hosts_df.repartition("site").sortWithinPartitions("site"),
            extract_hosts,
            schema,
        ),
        classify_shards(large_hosts_df, rules, extract_shard, schema),
    ).toDF(id_column, url_column, "text")


def extract_host_texts(
    htmls: Sequence[str | None], rules: BoilerplateRules
) -> list[str]:
    """Return the main text of each page of a single host."""
    distinct = list(dict.fromkeys(htmls))
    pages = [ColumnarPage.of(read_page(html)) for html in distinct]
    return list(
        map(
            dict(
                zip(
                    distinct,
                    extract_articles(pages, classify_host_blocks(pages, rules)),
                )
            ).get,
            htmls,
        )
    )


def extract_articles(pages: Sequence[ColumnarPage], labels: np.ndarray) -> list[str]:
    """Return the main text of each page, given a flat array of repetition labels for all their blocks."""
    labels_by_page = np.split(
        labels, lengths_to_offsets([len(page.texts) for page in pages])[1:-1]
    )
    return [
        "\n\n".join(_extract_article_blocks(page.page(), page_labels.tolist()))
        for page, page_labels in zip(pages, labels_by_page)
    ]


def _assign_shards(df: DataFrame, rules: BoilerplateRules) -> DataFrame:
    """Add each row's ``shard``, its host's ``n_shards``, and ``is_counted`` (whether the page counts in that shard).

    Identical pages go to the same shard and count once. To avoid skew, duplicates that would fill much of a shard are
    distributed by a hash of id and URL instead, and count only in the shard of the first copy.
    """
    df = df.withColumn("copy", F.xxhash64("id", "url"))
    page_aggs = aliased_columns(
        n_pages="count(*)",
        n_bytes="coalesce(sum(octet_length(html)), 0)",
        first_copy="min(copy)",
    )
    page_stats_df = stored(df.groupBy("site", "page").agg(*page_aggs))
    load = f"greatest(n_pages / {rules.shard_pages}, n_bytes / {rules.shard_bytes})"
    large_hosts_df = (
        page_stats_df.groupBy("site")
        .agg(*aliased_columns(n_pages="sum(n_pages)", n_bytes="sum(n_bytes)"))
        .filter(f"{load} > 1")
    )
    shard_counts_df = stored(
        large_hosts_df.selectExpr(
            "site",
            f"ceil({load}) AS n_shards",
            "int(log2(n_bytes + 1)) + 1 AS size_bits",
        )
    )
    skewed_pages_df = stored(
        page_stats_df.filter(f"n_pages > 1 AND {load} > 0.25").select(
            "page", "first_copy"
        )
    )
    return (
        join_lookup(
            join_lookup(df, shard_counts_df, ["site"]), skewed_pages_df, ["page"]
        )
        .fillna({"n_shards": 1})
        .selectExpr(
            "* EXCEPT (copy, first_copy)",
            "pmod(IF(first_copy IS NULL, xxhash64(page), copy), n_shards) AS shard",
            "coalesce(copy = first_copy, true) AS is_counted",
        )
    )


def _parse_html_column(df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``content``, the parsed and serialized page."""

    def parse_batches(batches: Batches) -> Batches:
        for batch in slices(batches, "html"):
            serialized = serialize_pages(map(read_page, batch["html"].to_pylist()))
            yield batch.drop_columns("html").append_column(
                "content", pa.array(serialized, pa.binary())
            )

    return map_batches(
        df,
        parse_batches,
        df.drop("html").withColumn("content", F.lit(None).cast("binary")).schema,
    )


def _with_texts(
    rows: pa.Table | pa.RecordBatch, shard: ShardPages, labels: np.ndarray
) -> pa.Table | pa.RecordBatch:
    texts = pa.array(extract_articles(shard.pages, labels), pa.string())
    return rows.select(["id", "url"]).append_column("text", texts.take(shard.of_rows))


def _extract_article_blocks(page: Page, labels: list[int]) -> list[str]:
    """Return the text of each non-boilerplate block in the region that contains most of the page's unique text."""
    weights = [
        (
            0
            if block.is_furniture or block.is_links or label >= STOCK
            else len(block.text) * (4 if label == OWN else 1)
        )
        for block, label in zip(page.blocks, labels)
    ]
    if not any(weights):
        return []
    headlines = [
        index
        for index, block in enumerate(page.blocks)
        if block.element.tag == "h1" and weights[index]
    ]
    container, body = _find_article_elements(page, weights, headlines)
    indices = range(container.first, container.end)
    if not any(index in indices for index in headlines):
        indices = [
            *[index for index in headlines if index < container.first][-1:],
            *indices,
        ]

    def should_keep(block: Block, label: int) -> bool:
        in_body = (
            block.element.tag == "h1"
            or block.element.is_plain
            and _get_block_container(block) is body
        )
        is_menu = block.is_links and not _is_in_plain_list_or_table(
            block, body, container
        )
        return not block.is_furniture and (
            label < TEMPLATE if in_body else label < STOCK and not is_menu
        )

    return [
        page.blocks[index].text
        for index in indices
        if should_keep(page.blocks[index], labels[index])
    ]


def _find_article_elements(
    page: Page, weights: list[int], headlines: list[int]
) -> tuple[Element, Element]:
    """Return the element enclosing the whole article, and the direct parent of most of its paragraphs."""
    prefix_sums = lengths_to_offsets(weights).tolist()

    def score(element: Element) -> tuple[bool, int, bool]:
        has_headline = any(
            element.first <= index < element.end for index in headlines[:2]
        )
        return (
            has_headline,
            prefix_sums[element.end] - prefix_sums[element.first],
            element.tag == "article",
        )

    # An article element with no headline and only a small share of the text is a teaser for another page.
    articles = [
        elem
        for elem in page.declared
        if elem.tag == "article" and score(elem) >= (False, prefix_sums[-1] / 4)
    ]
    main_elements = [
        elem for elem in page.declared if elem.tag == "main" and score(elem)[1]
    ]
    content_root = max(articles or main_elements, key=score, default=None)
    indices = (
        range(content_root.first, content_root.end)
        if content_root
        else range(len(weights))
    )
    container_weights = Counter()
    for index in filter(weights.__getitem__, indices):
        container_weights[_get_block_container(page.blocks[index])] += weights[index]
    body = max(container_weights, key=container_weights.get)
    if articles:
        return content_root, body
    sections = [
        container for container in container_weights if container.slot == body.slot
    ]
    first = min(
        [section.first for section in sections]
        + [i for i in headlines if indices.start <= i < body.end][-1:]
    )
    end = max(section.end for section in sections)
    return (
        next(
            ancestor
            for ancestor in body.lineage()
            if ancestor.first <= first and ancestor.end >= end
        ),
        body,
    )


def _is_in_plain_list_or_table(block: Block, body: Element, container: Element) -> bool:
    """Return whether only classless lists, tables and sections wrap the block in the article, as in a reference list."""
    ancestors = takewhile(
        lambda ancestor: ancestor is not body and ancestor is not container,
        block.element.lineage(),
    )
    is_inside = container.tag == "article" or body in block.element.lineage()
    return is_inside and all(
        ancestor.is_plain and ancestor.tag in _LIST_AND_TABLE_TAGS
        for ancestor in ancestors
    )


def _get_block_container(block: Block) -> Element:
    """Return the element that contains the block as one of its paragraphs."""
    return (
        block.element.parent if block.element.tag in PARAGRAPH_TAGS else block.element
    )
