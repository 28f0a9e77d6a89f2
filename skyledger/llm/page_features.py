"""DOM node features for the content extraction model, derived from tags, attribute tokens and subtree text."""

import re
from collections.abc import Sequence

import numpy as np

from skyledger.llm.dom import TEXT, Node
from skyledger.llm.tree_model import Forest, group_nodes_by_depth

# Tags with the same role share a one-hot feature; unlisted tags share one extra feature at the end.
_TAG_GROUPS = [
    TEXT,
    "body",
    "article main",
    "nav aside footer form menu dialog",
    "header hgroup",
    "h1",
    "h2 h3 h4 h5 h6",
    "p blockquote pre figure figcaption",
    "ul ol dl li dt dd",
    "table thead tbody tfoot caption tr td th",
]
_TAG_TO_GROUP = {
    tag: index for index, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}

# Keywords in class names, ids and roles that indicate boilerplate, user comments, headers and articles, in that order.
_NAME_GROUPS = [
    "ad ads adv advert advertisement adsbygoogle sponsor sponsored promo banner nav navbar navigation menu breadcrumb"
    " breadcrumbs crumbs pager pagination sidebar side aside rail widget related recommended complementary footer foot"
    " contentinfo copyright legal cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter"
    " subscribe signup login search share sharing social tags toolbar",
    "comment comments commentlist reply replies respond responses discussion feedback",
    "header head masthead top topbar",
    "article content main post entry story body text prose",
]
_NAME_TO_GROUP = {
    name: index for index, names in enumerate(_NAME_GROUPS) for name in names.split()
}
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""",
    re.IGNORECASE,
)
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def build_forest(pages: Sequence[Sequence[Node]]) -> Forest:
    """Build a forest with per-node features from parsed pages, numbering nodes consecutively across pages."""
    sizes = [len(page) for page in pages]
    roots = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    parents, depths, tags, attributes, texts, link_chars = zip(
        *(node for page in pages for node in page)
    )
    node_ids, depths = np.arange(len(tags)), np.array(depths)
    parents = np.where(depths > 0, np.array(parents) + roots, -1)
    parent_or_self = np.where(depths > 0, parents, node_ids)
    levels = group_nodes_by_depth(depths)[1:]

    def sum_subtrees(*values: np.ndarray) -> np.ndarray:
        totals = np.column_stack(values).astype(float)
        for nodes in reversed(levels):
            np.add.at(totals, parents[nodes], totals[nodes])
        return totals.T

    def propagate_to_descendants(mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for nodes in levels:
            mask[nodes] |= mask[parents[nodes]]
        return mask

    def is_page_argmax(values: np.ndarray) -> np.ndarray:
        return np.isin(node_ids, np.lexsort((-values, roots))[depths == 0]) & (
            values > 0
        )

    tag_groups = np.array([_TAG_TO_GROUP.get(tag, len(_TAG_GROUPS)) for tag in tags])
    name_bitmasks = {text: _name_group_bitmask(text) for text in set(attributes)}
    name_flags = (
        np.array([name_bitmasks[text] for text in attributes])[:, None]
        >> np.arange(len(_NAME_GROUPS))
        & 1
        == 1
    )
    own_chars = np.array([len(text) for text in texts])
    own_non_link_chars = np.maximum(own_chars - np.array(link_chars), 0)
    is_headline = (tag_groups[parent_or_self] == _TAG_TO_GROUP["h1"]) & (
        own_non_link_chars > 0
    )
    n_chars, n_non_link_chars, n_blocks, n_headlines, n_articles = sum_subtrees(
        own_chars,
        own_non_link_chars,
        own_chars > 0,
        is_headline,
        tag_groups == _TAG_TO_GROUP["article"],
    )

    # A boilerplate node that contains a headline is more likely a misclassified wrapper, such as "has-sidebar".
    is_boilerplate = (
        (tag_groups == _TAG_TO_GROUP["nav"]) | name_flags[:, 0] | name_flags[:, 1]
    )
    in_boilerplate = propagate_to_descendants(is_boilerplate & (n_headlines == 0))
    # The main content node is the element whose direct paragraphs have the most non-link, non-boilerplate text.
    own_content_chars = own_non_link_chars * ~in_boilerplate
    paragraph_chars = np.bincount(
        parent_or_self[parent_or_self], own_content_chars, len(tags)
    )
    is_main_content = is_page_argmax(paragraph_chars)
    n_content_chars, contains_main_content = sum_subtrees(
        own_content_chars, is_main_content
    )
    headlines_before = np.cumsum(is_headline) - is_headline

    features = [
        tag_groups[:, None] == np.arange(len(_TAG_GROUPS) + 1),
        name_flags,
        is_boilerplate & (n_headlines == 0),
        is_boilerplate & (n_headlines > 0),
        n_chars == 0,
        np.log1p(n_chars) / 4,
        np.log1p(np.minimum(n_blocks, 30)) / 2,
        np.log1p(n_chars / np.maximum(n_blocks, 1)) / 4,
        (n_chars - n_non_link_chars) / np.maximum(n_chars, 1),
        n_non_link_chars < n_chars / 4,
        n_content_chars / np.maximum(n_content_chars[roots], 1),
        n_content_chars / np.maximum(n_content_chars[parent_or_self], 1),
        paragraph_chars / np.maximum(n_content_chars, 1),
        n_headlines > 0,
        (n_headlines == 0) & (n_headlines[parent_or_self] > 0),
        (n_headlines == 0)
        & (n_headlines[roots] > 0)
        & (headlines_before == headlines_before[roots]),
        (n_headlines == 0) & (n_headlines[roots] > 0),
        n_articles > (tag_groups == _TAG_TO_GROUP["article"]),
        (n_articles == 0)
        & (n_articles[roots] > 0)
        & ~propagate_to_descendants(tag_groups == _TAG_TO_GROUP["article"]),
        is_main_content,
        contains_main_content,
        is_main_content[parent_or_self],
        n_blocks == n_blocks[parent_or_self],
    ]
    return Forest(parents, depths, np.column_stack(features))


def _name_group_bitmask(attributes: str) -> int:
    """Return a bitmask of the ``_NAME_GROUPS`` whose keywords appear in the attributes."""
    words = {
        word.lower()
        for value in _NAME_ATTRIBUTE_RE.findall(attributes)
        for word in _NAME_TOKEN_RE.findall(value)
    }
    return sum({1 << _NAME_TO_GROUP[word] for word in words if word in _NAME_TO_GROUP})
