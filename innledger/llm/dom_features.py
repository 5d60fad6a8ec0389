"""Per-node features for the content extraction model: tags, attribute tokens, density, depth and siblings."""

import re
from collections import Counter
from itertools import accumulate

import numpy as np

from innledger.llm.dom import HEADING_TAGS, Node

# Common tokens in class, id and role attributes, grouped by the page section they usually indicate.
ATTRIBUTE_TOKENS = {
    "content": "article body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tabs toc toolbar",
    "header": "banner brand branding head header logo masthead topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar social tags teaser"
    " trending widget widgets",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsense adslot advert advertisement advertising promo promotion sponsor sponsored",
    "form": "form login newsletter search signup subscribe subscription",
    "comments": "comment commentlist comments discussion feedback replies reply respond responses thread",
    "layout": "col column container grid has inner layout no outer page row site with wrap wrapper",
}
_TOKEN_KINDS = {
    token: kind for kind, tokens in ATTRIBUTE_TOKENS.items() for token in tokens.split()
}
_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_CUES = (
    "aside_tag",
    "header_tag",
    "form_tag",
    "article_tag",
    "main_tag",
    "list_tag",
    "table_tag",
    "quote_tag",
)
_CUES += ("content", "layout", "header", "comments", "other_furniture")
_TAG_CUES = {
    **dict.fromkeys(("nav", "aside", "footer", "dialog", "menu"), "aside_tag"),
    **dict.fromkeys(("ul", "ol", "dl"), "list_tag"),
    **dict.fromkeys(("blockquote", "pre", "figure"), "quote_tag"),
    **{tag: f"{tag}_tag" for tag in ("header", "form", "article", "main", "table")},
}
_BOILERPLATE_MASK = sum(
    1 << _CUES.index(cue)
    for cue in ("aside_tag", "form_tag", "comments", "other_furniture")
)
_HEADER_MASK = sum(1 << _CUES.index(cue) for cue in ("header_tag", "header"))
_ARTICLE_MASK = sum(
    1 << _CUES.index(cue) for cue in ("article_tag", "main_tag", "content")
)
_TAG_ROLES = {
    "p": 1,
    "li": 2,
    "td": 2,
    "th": 2,
    "dd": 2,
    "dt": 2,
    **dict.fromkeys(HEADING_TAGS, 3),
    "h1": 4,
}


def _get_cue_mask(node: Node) -> int:
    """Return a bitmask of the `_CUES` matched by a node's tag and attribute tokens."""
    cues = {_TAG_CUES.get(node.tag)}
    if node.names:
        cues |= {
            _TOKEN_KINDS.get(token.lower())
            for token in _TOKEN_PATTERN.findall(node.names)
        }
    return sum(
        {
            1 << _CUES.index(cue if cue in _CUES else "other_furniture")
            for cue in cues
            if cue
        }
    )


class _PageStats:
    """Per-node subtree totals and inherited cues, plus the page's reference nodes (headline, lead and densest)."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.filled = [
            idx
            for idx, node in enumerate(nodes)
            if idx and (node.text or node.children)
        ]
        self.chars = [len(node.text) for node in nodes]
        self.chars_before = [0, *accumulate(self.chars)]
        self.linked = [node.linked_chars for node in nodes]
        self.blocks = [int(bool(node.text)) for node in nodes]
        self.elements = [1] * len(nodes)
        self.cues = [0] * len(nodes)
        for idx in reversed(self.filled):
            parent = nodes[idx].parent
            self.cues[idx] = _get_cue_mask(nodes[idx])
            for totals in (self.chars, self.linked, self.blocks, self.elements):
                totals[parent] += totals[idx]

        self.depth = [0] * len(nodes)
        self.inherited = [0] * len(nodes)
        # Index of each node's nearest boilerplate ancestor and nearest article ancestor, including itself; 0 if none.
        self.furniture = [0] * len(nodes)
        self.article = [0] * len(nodes)
        for idx in self.filled:
            parent, cues = nodes[idx].parent, self.cues[idx]
            self.depth[idx], self.inherited[idx] = (
                self.depth[parent] + 1,
                self.inherited[parent] | cues,
            )
            self.furniture[idx] = (
                idx if cues & _BOILERPLATE_MASK else self.furniture[parent]
            )
            self.article[idx] = idx if cues & _ARTICLE_MASK else self.article[parent]

    def headline(self) -> int:
        """Return the index of the first highest-level heading, deprioritising those in boilerplate or links."""

        def sort_key(idx: int) -> tuple:
            in_page_header = (
                bool(self.inherited[idx] & _HEADER_MASK) and not self.article[idx]
            )
            is_link = 2 * self.linked[idx] > self.chars[idx]
            return (
                in_page_header or is_link,
                self.nodes[idx].tag,
                bool(self.furniture[idx]),
            )

        return min(
            (idx for idx in self.filled if self.nodes[idx].tag in HEADING_TAGS),
            key=sort_key,
            default=0,
        )

    def lead(self, headline: int) -> int:
        """Return the index of the first block after the headline, skipping links and boilerplate that starts after it."""
        blocks = (
            idx
            for idx in self.filled
            if idx > headline and 2 * self.linked[idx] < len(self.nodes[idx].text)
        )
        return next((idx for idx in blocks if self.furniture[idx] <= headline), 0)

    def densest(self) -> int:
        """Return the index of the element whose direct paragraphs have the most non-link text, downweighting boilerplate."""
        scores = Counter({0: 0})
        for idx in self.filled:
            node = self.nodes[idx]
            if node.text:
                parent = self.nodes[node.parent]
                weight = (
                    0.02
                    if self.inherited[idx] & (_BOILERPLATE_MASK | _HEADER_MASK)
                    else 1
                )
                score = weight * (len(node.text) - node.linked_chars)
                scores[parent.parent if parent.tag == "p" else node.parent] += score
        return scores.most_common(1)[0][0]

    def meeting_depths(self, target: int) -> list[int]:
        """Return the depth of each node's lowest common ancestor (LCA) with `target`."""
        depths = [0] * len(self.nodes)
        while target:
            depths[target], target = self.depth[target], self.nodes[target].parent
        for idx in self.filled:
            depths[idx] = depths[idx] or depths[self.nodes[idx].parent]
        return depths


def extract_node_features(nodes: list[Node]) -> tuple[list[int], np.ndarray]:
    """Return the indices of the nodes containing text, parents first, and a feature matrix with one row for each."""
    stats = _PageStats(nodes)
    chars = stats.chars
    linked_chars = stats.linked
    blocks = stats.blocks
    depth = stats.depth
    total_chars = stats.chars[0]
    headline = stats.headline()
    densest = stats.densest()
    headline_lca_depth = stats.meeting_depths(headline)
    densest_lca_depth = stats.meeting_depths(densest)
    lead = stats.lead(headline)
    lead_lca_depth = stats.meeting_depths(lead)
    has_article = any(node.tag == "article" for node in nodes)
    node_indices, rows = [], []
    for parent in (0, *stats.filled):
        siblings = nodes[parent].children
        sibling_type_counts = (
            Counter((nodes[idx].tag, nodes[idx].names) for idx in siblings)
            if len(siblings) > 1
            else {}
        )
        for sibling_pos, idx in enumerate(siblings):
            node, boilerplate, article = (
                nodes[idx],
                stats.furniture[idx],
                stats.article[idx],
            )
            prev_sibling = siblings[sibling_pos - 1]
            next_sibling = siblings[(sibling_pos + 1) % len(siblings)]
            node_indices.append(idx)
            tag_features = (
                bool(node.text),
                _TAG_ROLES.get(node.tag, 0),
                _TAG_ROLES.get(nodes[parent].tag, 0),
                bool(node.names),
                has_article,
            )
            density_features = (
                chars[idx],
                chars[idx] / total_chars,
                chars[idx] / chars[parent],
                chars[idx] / stats.elements[idx],
                chars[idx] / blocks[idx],
                blocks[idx],
                linked_chars[idx] / chars[idx],
                linked_chars[parent] / chars[parent],
            )
            sibling_features = (
                len(siblings),
                sibling_pos,
                len(siblings) - sibling_pos,
                sibling_type_counts.get((node.tag, node.names), 1) / len(siblings),
                _TAG_ROLES.get(nodes[prev_sibling].tag, 0),
                _TAG_ROLES.get(nodes[next_sibling].tag, 0),
                linked_chars[prev_sibling] / chars[prev_sibling],
                linked_chars[next_sibling] / chars[next_sibling],
            )
            position_features = (
                depth[idx],
                stats.chars_before[idx] / total_chars,
                idx >= headline,
                depth[idx] - headline_lca_depth[idx] if headline else -1,
                depth[headline] - headline_lca_depth[idx] if headline else -1,
                depth[idx] - densest_lca_depth[idx],
                depth[densest] - densest_lca_depth[idx],
                densest_lca_depth[idx] - densest_lca_depth[headline] if headline else 0,
                depth[lead] - lead_lca_depth[idx],
                lead_lca_depth[idx] - lead_lca_depth[headline],
            )
            ancestor_features = (
                depth[idx] - depth[boilerplate] if boilerplate else -1,
                bool(boilerplate)
                and headline_lca_depth[boilerplate] < depth[boilerplate],
                bool(boilerplate)
                and densest_lca_depth[boilerplate] < depth[boilerplate],
                depth[article] - depth[boilerplate],
                bool(article) and headline_lca_depth[article] == depth[article],
                bool(article) and densest_lca_depth[article] == depth[article],
            )
            rows.append(
                (
                    stats.cues[idx],
                    stats.inherited[idx],
                    *tag_features,
                    *density_features,
                    *sibling_features,
                    *position_features,
                    *ancestor_features,
                )
            )
    if not rows:
        return [], np.empty((0, 0), np.float32)
    features = np.array(rows, np.float32)
    cue_flags = (
        features[:, :2, None].astype(np.int32) >> np.arange(len(_CUES)) & 1
    ).reshape(len(rows), -1)
    return node_indices, np.hstack([cue_flags, features[:, 2:]], dtype=np.float32)
