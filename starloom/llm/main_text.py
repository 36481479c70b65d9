"""Extract article text from web pages with a tree-structured graphical model.

Every block element and text block has a hidden label indicating whether it contains article text.
A `TreeModel` conditions each label on the node's features and its parent's label, so a short line
among paragraphs is kept while a long one among menus is dropped. The output consists of the blocks
whose marginal probability exceeds 0.5. Extraction needs no shuffle.
"""

import pickle
from collections import Counter
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from starloom.llm.html_tree import (
    BLOCK_TAGS,
    TAG_TO_ID,
    TEXT,
    PageTree,
    Role,
    parse_page,
)
from starloom.llm.ragged import lengths_to_offsets
from starloom.llm.tasks import Batches, ship_package, slice_batches, text_or_empty
from starloom.llm.tree_model import NodeFeatures, Forest, TreeModel

_NUM_FEATURE_TEMPLATES = 14
_VALUES_PER_TEMPLATE = 256
_PAGES_PER_STEP = 16


def train_extractor(train_df: DataFrame, *, sample_pages: int = 2_000) -> TreeModel:
    """Fit a model on ``html`` labeled with ``main_text``, whose blocks are blank-line separated.

    About ``sample_pages`` distinct pages are sampled by hash and parsed on the executors, and only
    their features are collected. Rows with a null are ignored. A model trained on no pages
    extracts nothing.
    """

    def featurize(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _PAGES_PER_STEP):
                pages = batch.slice(offset, _PAGES_PER_STEP).to_pydict()
                trees = [parse_page(html) for html in pages["html"]]
                features = _extract_features(trees)
                example = features, _label_nodes(
                    features.forest, trees, pages["main_text"]
                )
                yield pa.record_batch(
                    {"draw": pages["draw"][:1], "data": [pickle.dumps(example)]}
                )

    pages = train_df.select(
        "html", "main_text", xxhash64("html").alias("draw")
    ).dropna()
    sample = pages.where(pmod("draw", lit(pages.count() + 1)) < sample_pages).distinct()
    # Bucket and sort by hash so that the model does not depend on the input partitioning.
    groups = sample.withColumn(
        "lot", pmod("draw", lit(sample_pages // 256 + 1))
    ).groupBy("lot")
    ship_package(train_df.sparkSession)
    parsed = groups.applyInArrow(
        lambda group: pa.Table.from_batches(
            featurize(group.sort_by("draw").to_batches())
        ),
        "draw long, data binary",
    )
    examples = [pickle.loads(row.data) for row in sorted(parsed.collect())]
    return TreeModel.fit(
        examples, 2 * _NUM_FEATURE_TEMPLATES * _VALUES_PER_TEMPLATE, len(BLOCK_TAGS)
    )


def extract_main_text(
    pages: DataFrame,
    model: TreeModel,
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's article text as ``text_column``, replacing any existing column of that name.

    Article blocks are joined by two newlines in document order. The text is empty if the page is
    null, is empty or has no article. Extraction depends only on ``html_column``.
    """

    @arrow_udf("string")
    def main_text(pages: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"html": pages})], "html")
        texts = chain.from_iterable(
            predict_main_texts(batch["html"].to_pylist(), model) for batch in batches
        )
        return pa.array(list(texts), pa.string())

    ship_package(pages.sparkSession)
    return pages.withColumn(text_column, main_text(text_or_empty(html_column)))


def predict_main_texts(pages: Sequence[str], model: TreeModel) -> list[str]:
    """Predict the article text for a small batch of pages, running inference on one forest."""
    trees = [parse_page(html) for html in pages]
    is_content = iter(
        (model.marginals(_extract_features(trees)).round(9) > 0.5).tolist()
    )
    return [
        "\n\n".join(
            [text for text, keep in zip(tree.texts, is_content) if keep and text]
        )
        for tree in trees
    ]


def _extract_features(trees: Sequence[PageTree]) -> NodeFeatures:
    """Extract language-independent features: tags, roles, lengths, link density and text share."""

    def concat(field: str) -> np.ndarray:
        return np.fromiter(
            chain.from_iterable(getattr(tree, field) for tree in trees), int
        )

    tree_sizes = np.array([len(tree.parents) for tree in trees])
    root = np.repeat(lengths_to_offsets(tree_sizes)[:-1], tree_sizes)
    parents = concat("parents") + root
    tags = concat("tags")
    roles = concat("roles")
    forest = Forest(parents, concat("depths"))
    is_text = tags == TAG_TO_ID[TEXT]
    texts = list(chain.from_iterable(tree.texts for tree in trees))

    total_chars = forest.gather_up(np.fromiter(map(len, texts), int))
    non_link_chars = total_chars - forest.gather_up(concat("linked"))
    length_bin = np.minimum(np.log2(total_chars / 8 + 1), 6).astype(int) + (
        total_chars > 0
    )
    link_bin = np.digitize(
        1 - non_link_chars / np.maximum(total_chars, 1), [0.01, 0.3, 0.6, 0.9]
    )
    text_share = non_link_chars / np.maximum(non_link_chars[root], 1)
    ends_sentence = np.array([text.endswith((".", "!", "?", "。")) for text in texts])
    has_copyright = np.array(["©" in text for text in texts]) & (length_bin < 6)

    # A form or a "sidebar layout" around the headline and most of the text is just a wrapper.
    is_headline = np.isin(tags, [TAG_TO_ID["h1"], TAG_TO_ID["main"]])
    has_headline = forest.gather_up(is_headline) > 0
    has_article = forest.gather_up(roles == Role.ARTICLE) > 0
    is_wrapper = (
        has_headline & (has_article | (text_share > 0.5)) & (roles > Role.HEADER)
    )
    roles = np.where(is_wrapper, Role.NONE, roles)
    boilerplate = forest.hand_down(np.where(roles > Role.HEADER, roles, 0))
    in_header = forest.hand_down(roles == Role.HEADER)
    in_article = forest.hand_down(roles == Role.ARTICLE)
    in_content = forest.hand_down(roles == Role.CONTENT) + 2 * in_article
    content_flags = in_content + 4 * has_article[root]
    headlines_seen = np.cumsum(
        is_headline & (boilerplate == 0) & ~(in_header & (in_content == 0))
    )
    after_headline = headlines_seen > headlines_seen[root]

    # Measure the share of the page's non-boilerplate text in each block's container, both over
    # the container's whole subtree and over just the blocks directly inside it.
    content_chars = forest.gather_up(
        np.where(is_text & (boilerplate == 0), non_link_chars, 0)
    )
    is_paragraph = np.bincount(parents[~is_text], minlength=len(tags)) == 0
    block = np.where(is_text & is_paragraph[parents], parents, np.arange(len(tags)))
    container = np.where(is_paragraph[block], parents[block], block)
    sibling_chars = np.bincount(container[is_text], content_chars[is_text], len(tags))
    container_share_bin, sibling_share_bin = (
        np.digitize(
            chars[container] / np.maximum(content_chars[root], 1),
            [0.02, 0.1, 0.3, 0.5, 0.8],
        )
        for chars in (content_chars, sibling_chars)
    )

    element_tag = np.where(is_text, tags[parents], tags)
    # Treat a table containing the headline as a layout table, and any other as a data table.
    table_type = forest.hand_down((tags == TAG_TO_ID["table"]) * (1 + has_headline))
    templates = [
        element_tag * 3 + table_type,
        element_tag,
        tags[container],
        roles,
        boilerplate,
        (boilerplate > 0) * 2 + (total_chars > 0),
        in_header * 8 + content_flags,
        np.where(has_copyright, 16, length_bin * 2 + ends_sentence),
        link_bin,
        link_bin[container] * 5 + link_bin,
        container_share_bin * 2 + (container == root),
        (sibling_share_bin * 6 + container_share_bin) * 2 + (in_content > 0),
        after_headline * 4 + has_headline[container] * 2 + has_headline[root],
        element_tag * 2 + (in_content > 0),
    ]
    offsets = (
        2 * np.arange(_NUM_FEATURE_TEMPLATES) + is_text[:, None]
    ) * _VALUES_PER_TEMPLATE
    return NodeFeatures(
        forest, (np.column_stack(templates) + offsets).astype(np.int16), tags
    )


def _label_nodes(
    forest: Forest, trees: Sequence[PageTree], articles: Sequence[str]
) -> np.ndarray:
    """Return a boolean mask of the nodes that contain part of their page's article.

    If a block occurs more often in the page than in the article (e.g. a menu repeats the headline),
    the occurrences with the highest share of surrounding article text are labeled positive.
    """
    blocks = [(page, text) for page, tree in enumerate(trees) for text in tree.texts]
    expected_counts = Counter(
        (page, " ".join(block.split()))
        for page, article in enumerate(articles)
        for block in article.split("\n\n")
    )
    matched = np.array([len(block[1]) * (block in expected_counts) for block in blocks])
    lengths = forest.gather_up(np.array([len(text) for _, text in blocks]))
    purity = (forest.gather_up(matched) / np.maximum(lengths, 1))[
        forest.parents[forest.parents]
    ]
    labels = np.zeros(len(blocks))
    for node in sorted(np.flatnonzero(matched), key=lambda node: -purity[node]):
        labels[node] = expected_counts[blocks[node]] > 0
        expected_counts[blocks[node]] -= 1
    return forest.gather_up(labels) > 0
