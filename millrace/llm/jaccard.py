"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The join uses prefix filtering: under any global token ordering, two similar sets share a token in a short prefix of
each. One ordering builds the inverted index, and a candidate pair must also share a prefix token under every
additional ordering before it is verified (Rong et al., 2013).

Duplicate groups are never expanded into all their pairs. Identical sets are linked by fingerprint. Other documents
that share a prefix token are first compared with a single pivot among them, which connects most groups in linear
time. Only documents still in different components are compared further: pairwise in small buckets, and tile by tile
in large ones. No edge that would merge two components is missed.

The number of pairs that share a phrase by chance is quadratic in the corpus size. They are pruned by their prefix
overlap count while each pair still carries only a few numeric columns through the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from millrace.llm.arrays import slice_batches
from millrace.llm.components import connected_components, local_components
from millrace.llm.postings import shared_postings
from millrace.llm.shingles import (
    COUNTERS,
    Frequencies,
    TokenSets,
    counter_indices,
    overlap_matrix,
    paired_overlaps,
    prefixes,
    shingle_sets,
)
from millrace.llm.spread import (
    Materializer,
    count_slots,
    bloom_prefilter,
    stored,
    join_pair_endpoints,
    join_group_stats,
)
from millrace.operators.lookup import lookup
from millrace.sinks.scratch import scratch_tables

# Buckets with more anchors than this (documents that may be the smaller side of a similar pair) are compared in tiles.
SMALL_BUCKET_THRESHOLD = 48
# Approximate limits on documents and shingles per tile; whichever is reached first applies.
TILE_DOCS, TILE_SHINGLES = 256, 1 << 18


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    orders: int = 3,
    small_bucket: int = SMALL_BUCKET_THRESHOLD,
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Group ``(doc_id, text)`` rows linked, directly or transitively, by a similarity of at least ``min_percent``.

    Only ASCII letters are lowercased before comparison. Returns one row per input row: ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest id in the group. The last three parameters affect performance only.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words match
    nothing. Rows with a null id also match nothing and get a null component. Duplicate rows are preserved, and other
    columns are ignored.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1 or orders < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words and orders at least 1"
        )

    def iter_counter_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, "text"):
            yield from counter_indices(batch["text"], shingle_words)

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), "text")
    frequencies = spark.sparkContext.broadcast(
        Frequencies.of(
            count_slots(texts.select("text"), iter_counter_indices, COUNTERS)
        )
    )
    measure = SimilarityMeasure(shingle_words, min_percent, orders, frequencies)
    with scratch_tables(spark) as keep:
        signatures = keep(measure.signatures(texts))
        duplicate_edges = _copies(signatures, keep)
        postings = keep(_build_inverted_index(signatures, duplicate_edges, measure))
        pivot_pairs = keep(_pairs_with_pivots(postings, measure, keep))
        initial_components = connected_components(
            duplicate_edges.union(
                _verify_candidates(pivot_pairs, signatures, texts, measure, keep)
            ),
            keep,
        )

        unresolved = _unresolved_postings(
            postings, initial_components, measure, small_bucket, keep
        )
        pairs = _pairs_across_components(
            unresolved.filter(col("anchors") <= small_bucket), measure
        )
        edges = _verify_candidates(
            keep(pairs.join(pivot_pairs, ["a", "b"], "left_anti")),
            signatures,
            texts,
            measure,
            keep,
        )
        large_buckets = unresolved.filter(col("anchors") > small_bucket)
        if not large_buckets.isEmpty():
            edges = edges.union(
                measure.link_tiles(_tile_pairs(large_buckets, texts, tile_docs, keep))
            )
        components = connected_components(edges.union(initial_components), keep)
        return stored(
            _with_components(signatures.select("doc_id", "n_shingles"), components)
        )


@dataclass(frozen=True)
class SimilarityMeasure:
    """The similarity criteria, and the join stages that process document text."""

    shingle_words: int
    min_percent: int
    orders: int
    frequencies: Broadcast

    def signatures(self, texts: DataFrame) -> DataFrame:
        """Compute each shingle set's size, fingerprint and prefix per ordering.

        Only the indexed prefix needs 64 bits.
        """

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "text"):
                sets = self._weighted_sets(batch["text"])
                fingerprints = [
                    xxhash.xxh3_128_digest(tokens) for tokens in sets.each()
                ]
                columns = {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes(),
                    "fingerprint": fingerprints,
                }
                for order, ranks in enumerate(self._prefixes(sets)):
                    columns[f"prefix_{order}"] = ranks.to_binary(
                        np.uint32 if order else np.uint64
                    )
                yield pa.record_batch(columns)

        extra_fields = "".join(f", {name} binary" for name in self.further_prefixes())
        return texts.mapInArrow(
            compute_signatures,
            f"doc_id long, n_shingles long, fingerprint binary, prefix_0 binary{extra_fields}",
        )

    def further_prefixes(self) -> list[str]:
        """Return the names of the signature columns that hold the non-indexed prefixes."""
        return [f"prefix_{order}" for order in range(1, self.orders)]

    def suffices(self, shared, size, other_size):
        """Check whether an overlap of ``shared`` tokens meets the similarity threshold. Accepts columns or arrays."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)

    def may_suffice(
        self, prefix_overlap: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether two sets can meet the threshold if their prefixes share at most ``prefix_overlap`` tokens.

        Any other shared tokens must come after the prefix that ends first.
        """
        max_suffix_size = floor(
            (greatest(size, other_size) * self.min_percent - 1) / 100
        )
        return self.suffices(
            least(prefix_overlap + max_suffix_size, size, other_size), size, other_size
        )

    def within_reach(self, posting: Column, other: Column) -> Column:
        """Apply the positional filter: check that enough tokens remain, assuming this is the first shared token."""
        remaining = least(
            posting["n_shingles"] - posting["position"],
            other["n_shingles"] - other["position"],
        )
        return self.suffices(remaining, posting["n_shingles"], other["n_shingles"])

    def share_enough(self, posting: Column, other: Column) -> Column:
        """Check whether both postings' documents have enough prefix tokens ``shared`` with any other document."""
        return self.may_suffice(
            least(posting["shared"], other["shared"]),
            posting["n_shingles"],
            other["n_shingles"],
        )

    def is_anchor(self) -> Column:
        """Check whether a posting can be the first token shared with a similar set of equal or greater size.

        The other set lacks all preceding tokens, and each of those increases the required prefix overlap.
        """
        size = col("n_shingles")
        position = col("position")
        return self.suffices(size - position, size, size) & (
            100 * col("shared") / self.min_percent > position
        )

    def meet_in_every_order(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` that overlap in every non-indexed prefix. The input must include the prefixes."""

        def filter_by_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name in self.further_prefixes():
                    left, right = (
                        TokenSets.from_binary(batch[f"{name}_{endpoint}"], np.uint32)
                        for endpoint in "ab"
                    )
                    batch = batch.filter(paired_overlaps(left, right) > 0)
                yield batch.select(["a", "b"])

        return pairs.mapInArrow(filter_by_prefixes, "a long, b long")

    def link_pairs(self, pairs: DataFrame) -> DataFrame:
        """Return an edge ``(a, b)`` for each pair whose ``text_a`` and ``text_b`` meet the similarity threshold."""

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(slice_batches(batches, "text_a"), "text_b"):
                left, right = (
                    shingle_sets(batch[name], self.shingle_words)
                    for name in ("text_a", "text_b")
                )
                is_similar = self.suffices(
                    paired_overlaps(left, right), left.sizes(), right.sizes()
                )
                yield batch.select(["a", "b"]).filter(is_similar)

        return pairs.mapInArrow(verify, "a long, b long")

    def link_tiles(self, tile_pairs: DataFrame) -> DataFrame:
        """For each tile pair, return spanning edges ``(a, b)`` that connect the components of similar documents."""

        def verify(pair: pa.Table) -> pa.Table:
            return pa.table(
                list(
                    self._spanning_links(
                        pair["docs_a"][0].values, pair["docs_b"][0].values
                    )
                ),
                ["a", "b"],
            )

        return (
            tile_pairs.groupBy("a", "b")
            .applyInArrow(verify, "a long, b long")
            .distinct()
        )

    def _spanning_links(
        self, left_docs: pa.StructArray, right_docs: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray]:
        left, right = (
            self._weighted_sets(docs.field("text")) for docs in (left_docs, right_docs)
        )
        left_ids, right_ids = (
            docs.field("component_id").to_numpy() for docs in (left_docs, right_docs)
        )
        edge_mask = left_ids[:, None] != right_ids
        for left_prefixes, right_prefixes in zip(
            self._prefixes(left), self._prefixes(right)
        ):
            edge_mask &= overlap_matrix(left_prefixes, right_prefixes) > 0
        if edge_mask.any():
            edge_mask &= self.suffices(
                overlap_matrix(left, right), left.sizes()[:, None], right.sizes()
            )
        rows, columns = np.nonzero(edge_mask)
        return local_components(left_ids[rows], right_ids[columns])

    def _weighted_sets(self, texts: pa.Array) -> TokenSets:
        return shingle_sets(
            texts, self.shingle_words, self.frequencies.value.word_weights
        )

    def _prefixes(self, sets: TokenSets) -> Iterator[TokenSets]:
        return (
            prefixes(sets, self.frequencies.value.classes, order, self.min_percent)
            for order in range(self.orders)
        )


def _copies(signatures: DataFrame, keep: Materializer) -> DataFrame:
    """Link documents with identical shingle sets, with an edge from the smallest id ``a`` to each duplicate ``b``."""
    non_empty = signatures.filter("n_shingles > 0").selectExpr(
        "doc_id AS b", "fingerprint"
    )
    canonical = (
        non_empty.groupBy("fingerprint")
        .agg(F.min("b").alias("a"), count("*").alias("n"))
        .filter("n > 1")
    )
    return keep(
        join_group_stats(non_empty, keep(canonical), "fingerprint", "n")
        .filter("a < b")
        .select("a", "b")
    )


def _build_inverted_index(
    signatures: DataFrame, copies: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Build the postings, excluding exact duplicates, and add each document's total ``shared`` token count."""
    indexed = signatures.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "n_shingles", "prefix_0 AS prefix"
    )
    num_prefix_tokens = indexed.selectExpr(
        f"sum(n_shingles * {100 - measure.min_percent} DIV 100 + 1)"
    ).first()[0]
    postings = shared_postings(indexed, num_prefix_tokens).join(
        copies, col("doc_id") == col("b"), "left_anti"
    )
    return postings.withColumn("shared", _sum_per_document(col("tokens")))


def _sum_per_document(tokens: Column) -> Column:
    return F.sum(tokens).over(Window.partitionBy("doc_id"))


def _pairs_with_pivots(
    postings: DataFrame, measure: SimilarityMeasure, keep: Materializer
) -> DataFrame:
    """Pair each bucket's documents with its pivot: the most representative one, which has the fewest rarer tokens."""
    members = postings.select(
        "bucket", struct("position", "doc_id", "n_shingles", "shared").alias("member")
    )
    pivots = (
        members.groupBy("bucket")
        .agg(F.min("member").alias("pivot"), count("*").alias("n"))
        .filter("n > 1")
    )
    pairs = join_group_stats(members, keep(pivots), "bucket", "n").filter(
        "member.doc_id <> pivot.doc_id"
    )
    member, pivot = col("member"), col("pivot")
    candidates = pairs.filter(
        measure.within_reach(member, pivot) & measure.share_enough(member, pivot)
    )
    return candidates.select(*_canonical_pair(member, pivot)).distinct()


def _canonical_pair(posting: Column, other: Column) -> tuple[Column, Column]:
    ids = posting["doc_id"], other["doc_id"]
    return least(*ids).alias("a"), greatest(*ids).alias("b")


def _verify_candidates(
    pairs: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    measure: SimilarityMeasure,
    keep: Materializer,
) -> DataFrame:
    """Filter materialized ``pairs`` to the similar ones. Texts are joined only to those passing every prefix filter."""
    if prefix_cols := measure.further_prefixes():
        pairs = keep(
            measure.meet_in_every_order(
                _with_documents(pairs, signatures.select("doc_id", *prefix_cols))
            )
        )
    return measure.link_pairs(_with_documents(pairs, texts))


def _with_documents(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Apply ``join_pair_endpoints`` to a full document table, Bloom filtering out most rows before the shuffle."""
    return join_pair_endpoints(
        pairs, bloom_prefilter(table, pairs.selectExpr("stack(2, a, b) AS doc_id"))
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components.withColumnRenamed("id", "doc_id"), ["doc_id"])
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _unresolved_postings(
    postings: DataFrame,
    components: DataFrame,
    measure: SimilarityMeasure,
    small_bucket: int,
    keep: Materializer,
) -> DataFrame:
    """Return the postings of buckets that still span multiple components, with each bucket's ``anchors`` count.

    ``shared`` is recomputed over these postings only. ``uncounted`` is a document's token count in large buckets.
    """
    assigned = keep(_with_components(postings, components))
    spans_components = (F.min("component_id") < F.max("component_id")).alias("mixed")
    buckets = (
        assigned.groupBy("bucket")
        .agg(count("*").alias("members"), spans_components)
        .filter("mixed")
        .drop("mixed")
    )
    tokens = col("tokens")
    counted = when(col("members") <= small_bucket, col("tokens")).otherwise(0)
    count_cols = {
        "counted": counted,
        "uncounted": _sum_per_document(tokens - counted),
        "shared": _sum_per_document(tokens),
    }
    unresolved = join_group_stats(
        assigned, keep(buckets), "bucket", "members"
    ).withColumns(count_cols)
    unresolved = keep(unresolved.withColumn("is_anchor", measure.is_anchor()))
    anchor_counts = unresolved.groupBy("bucket").agg(
        count_if("is_anchor").alias("anchors"), count("*").alias("n")
    )
    return keep(
        join_group_stats(unresolved, keep(anchor_counts), "bucket", "n").drop(
            "n", "members", "tokens"
        )
    )


def _pairs_across_components(
    postings: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Generate the candidate pairs whose first shared token is in a bucket with few anchors.

    Small buckets enumerate all pairs, so their shared tokens are counted exactly. Large buckets only pair anchors
    with members, and their tokens are assumed to be shared by any pair that might contain them.
    """
    rows = postings.select(
        "bucket", struct(*postings.drop("bucket", "anchors").columns)
    )
    eligible = rows.toDF("bucket", "one").filter("one.counted > 0 OR one.is_anchor")
    pairs = lookup(
        rows.toDF("bucket", "other"),
        eligible,
        ["bucket"],
        "inner",
        spread_by="other.doc_id",
    )
    posting, other = col("one"), col("other")
    candidates = pairs.filter("one.component_id <> other.component_id").filter(
        measure.share_enough(posting, other)
    )
    ordered_pairs = candidates.filter(
        "(one.n_shingles, one.doc_id) < (other.n_shingles, other.doc_id)"
    )
    size_cols = posting["n_shingles"].alias("size"), other["n_shingles"].alias(
        "other_size"
    )
    overlaps = ordered_pairs.groupBy(*_canonical_pair(posting, other), *size_cols).agg(
        expr(
            "sum(least(one.counted, other.counted)) + max(least(one.uncounted, other.uncounted)) AS tokens"
        ),
        bool_or(measure.within_reach(posting, other)).alias("within_reach"),
    )
    can_meet_threshold = measure.may_suffice(
        col("tokens"), col("size"), col("other_size")
    )
    return overlaps.filter(col("within_reach") & can_meet_threshold).select("a", "b")


def _tile_pairs(
    postings: DataFrame, texts: DataFrame, tile_docs: int, keep: Materializer
) -> DataFrame:
    """Tile the documents of large buckets and return ``(docs_a, docs_b)`` for each tile pair that may add an edge.

    Each document belongs to exactly one tile, however many buckets it is in. Tile families that share a bucket are
    paired before being expanded into tiles, so tiles of the same large component are never compared.
    """
    tiles = _tiles(postings, tile_docs, keep)
    members = bloom_prefilter(texts, tiles.select("doc_id")).join(tiles, "doc_id")
    docs_by_tile = keep(
        members.groupBy("family", "tile").agg(
            collect_set(struct("component_id", "text")).alias("docs")
        )
    )

    families = (
        lookup(postings.select("doc_id", "bucket"), tiles, ["doc_id"])
        .select("bucket", "side", "family")
        .distinct()
    )
    pairs = families.toDF("bucket", "side_a", "family_a").join(
        families.toDF("bucket", "side_b", "family_b"), "bucket"
    )
    pairs = pairs.filter(
        "family_a < family_b OR (family_a = family_b AND side_a IS NULL)"
    )
    pairs = pairs.select("family_a", "family_b").distinct()
    for endpoint in "ab":
        pairs = pairs.join(
            docs_by_tile.selectExpr(
                f"family AS family_{endpoint}", f"tile AS {endpoint}"
            ),
            f"family_{endpoint}",
        )
    return join_pair_endpoints(
        keep(pairs.filter("family_a < family_b OR a <= b").select("a", "b")),
        docs_by_tile.drop("family"),
    )


def _tiles(postings: DataFrame, tile_docs: int, keep: Materializer) -> DataFrame:
    """Assign each document to a ``tile`` within its ``family``.

    The family is the document's component (``side``) if that component is large, and otherwise its first bucket.
    """
    aggregates = F.min("bucket").cast("string").alias("bucket"), F.max(
        "n_shingles"
    ).alias("size")
    docs = keep(postings.groupBy("doc_id", "component_id").agg(*aggregates))
    with_component_size = join_group_stats(
        docs, keep(docs.groupBy("component_id").count()), "component_id", "count"
    )
    large_component_id = when(col("count") >= tile_docs, col("component_id"))
    docs = keep(
        with_component_size.withColumns(
            {
                "side": large_component_id,
                "family": coalesce(concat(lit("side "), large_component_id), "bucket"),
            }
        )
    )
    num_tiles = ceil(F.sum(greatest(col("size") / TILE_SHINGLES, lit(1 / tile_docs))))
    with_tile_count = join_group_stats(
        docs,
        keep(docs.groupBy("family").agg(num_tiles.alias("tiles"))),
        "family",
        "tiles",
    )
    tile = concat_ws("/", "family", pmod(xxhash64("doc_id"), col("tiles")))
    return keep(
        with_tile_count.select(
            "doc_id", "component_id", "side", "family", tile.alias("tile")
        )
    )
