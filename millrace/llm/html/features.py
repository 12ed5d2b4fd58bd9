"""Features for the DOM node classifier, vectorized over all nodes in a batch of pages."""

from __future__ import annotations

import numpy as np

from millrace.llm.arrays import offsets_from_lengths
from millrace.llm.html.dom import NUM_CUES, TAG_CUES, TITLE_KIND, WORD_CUES, Nodes

CONTENT_CUES = TAG_CUES["article"] | TAG_CUES["main"] | WORD_CUES["content"]


def subtree_sums(nodes: Nodes, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each node and its descendants."""
    prefix_sums = offsets_from_lengths(values)
    return prefix_sums[nodes.end] - prefix_sums[:-1]


def node_features(nodes: Nodes) -> np.ndarray:
    """Build a feature matrix with one row per node. All features are language-independent."""
    stats = _TreeStats(nodes)
    return np.column_stack(
        [*stats.density(), *stats.names(), *stats.siblings(), *stats.place()]
    ).astype(np.float32)


class _TreeStats:
    """DOM tree statistics shared by several feature groups."""

    def __init__(self, nodes: Nodes):
        self.nodes = nodes
        self.number = np.arange(len(nodes.parent))
        self.root = np.maximum.accumulate(np.where(nodes.depth == 0, self.number, 0))
        self.own_chars = np.fromiter(map(len, nodes.texts), np.int64)
        self.is_text = self.own_chars > 0
        self.chars, self.runs = subtree_sums(nodes, self.own_chars), subtree_sums(
            nodes, self.is_text
        )
        self.plain = self.chars - subtree_sums(nodes, nodes.link_chars)
        self.link_share = 1 - _safe_ratio(self.plain, self.chars)
        self.titles = subtree_sums(nodes, self.is_text & (nodes.kind == TITLE_KIND))
        # Collapse each chain of single-child wrappers into one node, represented by its outermost element.
        is_outermost = self.runs != self.runs[nodes.parent]
        self.element = self._nearest(is_outermost)
        self.parent = nodes.parent[self.element]
        self.lineage = (
            self.element,
            self.element[self.parent],
            self.element[self.parent[self.parent]],
        )
        self.level = np.cumsum(
            is_outermost
            - np.bincount(nodes.end[is_outermost], minlength=len(is_outermost) + 1)[:-1]
        )

    def density(self) -> list[np.ndarray]:
        """Compute text size and density features for the subtrees of each node, its parent and its grandparent."""
        stats = [
            self.runs,
            self.link_share,
            _safe_ratio(self.chars, self.runs),
            _safe_ratio(self.chars, subtree_sums(self.nodes, self.nodes.tags) + 1),
            _safe_ratio(self.plain, self.plain[self.root]),
            _safe_ratio(subtree_sums(self.nodes, self.nodes.controls), self.runs),
        ]
        kinds = (
            self.nodes.kind[idx] for idx in (self.number, self.parent, *self.lineage)
        )
        return [
            self.is_text,
            self.chars,
            *kinds,
            *(stat[idx] for idx in self.lineage for stat in stats),
        ]

    def names(self) -> list[np.ndarray]:
        """Compute features from the tag and attribute cues of each node, its ancestors and its descendants."""
        nodes, features = self.nodes, []
        for bit in range(NUM_CUES):
            has_cue = nodes.cues >> bit & 1 > 0
            features.append(self._steps_up(self._nearest(has_cue), has_cue))
            if 1 << bit & CONTENT_CUES:
                cue_counts = subtree_sums(nodes, has_cue)
                features += [cue_counts, cue_counts[self.root]]
        content_ancestor = self._nearest(nodes.cues & CONTENT_CUES > 0)
        boilerplate_ancestor = self._nearest(nodes.cues & ~CONTENT_CUES > 0)
        # A page-level wrapper may have a class like "has-sidebar", so the size of the element with the cue matters.
        for ancestor in (content_ancestor, boilerplate_ancestor):
            features += [
                _safe_ratio(self.plain[ancestor], self.plain[self.root]),
                self.titles[self.root] - self.titles[ancestor],
            ]
        return [
            *features,
            np.sign(nodes.depth[content_ancestor] - nodes.depth[boilerplate_ancestor]),
        ]

    def siblings(self) -> list[np.ndarray]:
        """Compute sibling features. Comments and teasers repeat one tag and class, each with several text runs."""
        nodes, n_nodes = self.nodes, len(self.number)
        parent = np.where(nodes.depth > 0, nodes.parent, n_nodes + self.number)
        _, group_ids, group_sizes = np.unique(
            parent * (n_nodes + 1) + nodes.look, return_inverse=True, return_counts=True
        )
        group_text_ratio = _safe_ratio(
            np.bincount(group_ids, self.plain)[group_ids], self.plain[nodes.parent]
        )
        next_sibling = np.where(nodes.end < nodes.end[nodes.parent], nodes.end, n_nodes)
        prev_sibling = np.full(n_nodes + 1, n_nodes)
        prev_sibling[next_sibling] = self.number
        features = [
            stat[idx]
            for idx in self.lineage
            for stat in (group_sizes[group_ids] * np.sign(nodes.look), group_text_ratio)
        ]
        for sibling in (next_sibling, prev_sibling):
            features += [
                np.append(stat, -1)[sibling[self.element]]
                for stat in (self.plain, self.link_share, nodes.kind)
            ]
        return [
            *features,
            np.bincount(parent)[parent][self.element],
            _safe_ratio(self.plain, self.plain[self.parent]),
        ]

    def place(self) -> list[np.ndarray]:
        """Compute each node's position relative to the title and to the element with the most paragraph text."""
        nodes, n_nodes = self.nodes, len(self.number)
        paragraph_chars = np.bincount(self.parent, self.plain * self.is_text, n_nodes)
        main_container = self._best_of_page(paragraph_chars)
        title = self._best_of_page(
            self.is_text * (nodes.kind == TITLE_KIND) * (1 + self.plain)
        )
        char_offsets = offsets_from_lengths(self.plain * self.is_text)
        run_offsets = offsets_from_lengths(self.is_text)
        features = [
            nodes.depth,
            self.level,
            _safe_ratio(paragraph_chars[self.element], paragraph_chars[main_container]),
            _safe_ratio(paragraph_chars[self.parent], paragraph_chars[main_container]),
            _safe_ratio(
                char_offsets[:-1] - char_offsets[self.root], self.plain[self.root]
            ),
            run_offsets[nodes.end[self.root]] - run_offsets[nodes.end],
            self.titles[self.root],
            self.runs[self.root],
        ]
        # An article split by ads continues in elements with the same tag and class.
        signatures = nodes.look[self.element]
        features += [
            np.sign(signatures[idx]) * (signatures[idx] == signatures[main_container])
            for idx in self.lineage
        ]
        for anchor in (main_container, title):
            contains_anchor = (self.number <= anchor) & (anchor < nodes.end)
            common_ancestor = self._nearest(contains_anchor)
            features += [
                self.level - self.level[common_ancestor],
                self.level[anchor] - self.level[common_ancestor],
                run_offsets[:-1] - run_offsets[anchor],
                run_offsets[self.parent] - run_offsets[anchor],
            ]
        return [*features, run_offsets[main_container] - run_offsets[title]]

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to the root."""
        ancestors = np.where(mask, self.number, self.nodes.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def _steps_up(self, ancestors: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return np.where(mask[ancestors], self.level - self.level[ancestors], np.inf)

    def _best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return the argmax of ``values`` within each node's page, breaking ties by document order."""
        return np.lexsort((-values, self.root))[self.root]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
