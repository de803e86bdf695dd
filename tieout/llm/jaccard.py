"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

If two ordered sets share at least ``a`` elements, the first ``m`` of those are among the first ``size - a + m``
elements of each set. A longer prefix scans more postings but requires more matches before a pair is verified.
``m`` is chosen per document from the lengths of its posting lists (Wang, Li and Feng,
"Can we beat the prefix filtering?", SIGMOD 2012).

Exact duplicates generate no candidate pairs, because identical sets are deduplicated to one representative.
When computing connected components, near-duplicates generate few: documents in a long posting list are first
compared with its most typical member (the leader), and then only with documents still in a different component.
"""

from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.frames import (
    select_id_and_text,
    small_batches,
    filter_to_ids,
    exclude_ids,
)
from tieout.llm.shingles import select_rarest_shingles, shingle_set
from tieout.operators.graph import connected_components
from tieout.operators.skew import lookup_join, many_to_many_join
from tieout.storage.scratch import frees_scratch, materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
MAX_MATCHES = 5

# Cost model: verifying this many shingles of a pair costs about as much as scanning one posting.
_SHINGLES_PER_POSTING = 2

_LONG_LIST_THRESHOLD = 8
_SIZE_STEP = 1.05

# Maximum number of postings per join side that one task compares for a posting list.
_TILE_SIDE = 4_000


@frees_scratch
def near_duplicate_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its connected component's smallest id)."""
    return JaccardJoin(documents, width, similarity).components()


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``similarity`` (inclusive).

    Null, empty and blank texts have no shingles and are never linked, nor are rows with a null id. Rows with the
    same id form one node that has the links of all their texts. Shingles are compared as 64-bit hashes.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WORDS,
        similarity: float = SIMILARITY_THRESHOLD,
    ):
        if not 0 < similarity <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        self._documents = select_id_and_text(documents)
        self._width = width
        self._similarity = Fraction(str(similarity))
        with small_batches(documents):
            prefixes = select_rarest_shingles(
                self._documents, width, float(1 - self._similarity), MAX_MATCHES
            )
            self._prefixes = materialize(prefixes, "prefixes")

    @cached_property
    def copies(self) -> DataFrame:
        """Each ``doc_id`` that duplicates a smaller id's shingle set, with the smallest id as ``representative``."""
        fingerprints = self._prefixes.filter(F.col("size") > 0).select(
            "doc_id", "fingerprint"
        )
        groups = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("representative"), F.count("*").alias("count")
        )
        groups = materialize(groups.filter(F.col("count") > 1), "classes")
        members = lookup_join(
            fingerprints,
            groups,
            ["fingerprint"],
            "inner",
            spread_by=["doc_id"],
            counts=groups,
        )
        return materialize(
            members.filter(F.col("doc_id") != F.col("representative")).drop("count"),
            "copies",
        )

    @cached_property
    def postings(self) -> DataFrame:
        """Inverted index of the prefix tokens shared between representatives.

        Each row has the ``token`` and its posting ``count``; the ``doc_id``, the token's ``position`` in the
        prefix and the number of shared tokens preceding it (``ahead``); and the document's set ``size`` and
        required number of prefix ``matches``.
        """
        row_hash = F.xxhash64("doc_id", "fingerprint")
        prefixes = self._prefixes.withColumn("row", row_hash)
        duplicates = self.copies.withColumn("row", row_hash)
        tokens = exclude_ids(
            prefixes.dropna(subset="doc_id"), duplicates, "row"
        ).selectExpr("doc_id", "size", "posexplode(prefix) AS (position, token)")
        counts = materialize(
            tokens.groupBy("token").count().filter(F.col("count") > 1), "shared-tokens"
        )
        postings = lookup_join(
            tokens, counts, ["token"], "inner", spread_by=["doc_id"], counts=counts
        ).withColumns(
            {
                "ahead": F.row_number().over(
                    Window.partitionBy("doc_id").orderBy("position")
                )
                - 1,
                "matches": self._cheapest_match_count(),
            }
        )
        return materialize(
            postings.filter(
                _can_reach_overlap(_ceil_multiply(self._similarity, F.col("size")))
            ),
            "postings",
        )

    def links(self) -> DataFrame:
        """Return all linked pairs of representatives as ``doc_id``, ``other_id``, ``intersection`` and ``union``."""
        return self._verified(
            self._candidates(
                self._meetings(self.postings, self.postings, self._long_lists)
            )
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, skipping already connected pairs."""
        initial = connected_components(
            self._verified(self._pairs_with_leaders()).select("doc_id", "other_id")
        )
        new_edges = self._verified(
            self._candidates(self._meetings_between(initial))
        ).select("doc_id", "other_id")
        merged = connected_components(
            initial.union(new_edges).union(
                self.copies.select("doc_id", "representative")
            )
        )
        labeled_df = _with_component(self._prefixes, merged)
        return labeled_df.selectExpr(
            "doc_id", "size AS n_shingles", "component AS component_id"
        )

    @cached_property
    def _long_lists(self) -> DataFrame:
        """The ``token``, ``count`` and ``leader`` of each long posting list.

        The leader is the document with the earliest token position in the list's most common size bucket.
        """
        size_bucket = F.floor(F.log(_SIZE_STEP, "size"))
        leader = F.min(F.struct("position", "size", "doc_id", "ahead"))
        return _aggregate_largest_group(self.postings, size_bucket, leader, "leader")

    def _cheapest_match_count(self) -> Column:
        doc_window = Window.partitionBy("doc_id")
        size = F.col("size")
        min_overlap = _ceil_multiply(self._similarity, size)
        # Long posting lists are mostly near-duplicates of similar size, which only match within a shorter prefix.
        likely_overlap = F.when(
            F.col("count") >= _LONG_LIST_THRESHOLD, self._least_overlap(size, size)
        ).otherwise(min_overlap)

        def estimate_cost(matches: int) -> Column:
            in_prefix = F.col("position") < size - likely_overlap + matches
            other_postings = F.when(in_prefix, F.col("count") - 1).otherwise(0)
            num_scanned = F.sum(other_postings).over(doc_window)
            max_list_size = F.max(other_postings).over(doc_window)
            # Each candidate needs `matches` postings, at most one of which is in the longest list.
            num_candidates = F.least(
                num_scanned / matches,
                F.try_divide(num_scanned - max_list_size, F.lit(matches - 1)),
            )
            cost = num_scanned + num_candidates * size / _SHINGLES_PER_POSTING
            return F.when(
                min_overlap >= matches,
                F.struct(cost.alias("cost"), F.lit(matches).alias("matches")),
            )

        return F.least(*map(estimate_cost, range(1, MAX_MATCHES + 1)))["matches"]

    def _pairs_with_leaders(self) -> DataFrame:
        """Pair each document in a long posting list with the leader of its longest list that passes ``_may_link``."""
        leaders = self._long_lists
        pairs = lookup_join(
            self.postings,
            leaders,
            ["token", "count"],
            "inner",
            spread_by=["doc_id"],
            counts=leaders,
        )
        leader_cols = (
            f"leader.{name} AS other_{name}" for name in ("position", "size", "ahead")
        )
        pairs = pairs.selectExpr("*", "leader.doc_id AS other_id", *leader_cols).filter(
            self._may_link()
        )
        return pairs.groupBy("doc_id").agg(
            F.max(F.struct("count", "other_id"))["other_id"].alias("other_id")
        )

    def _meetings_between(self, components: DataFrame) -> DataFrame:
        """Return prefix token matches between documents in different components.

        The largest component in each long posting list is indexed under a separate join key that its own members
        do not probe, so they are never joined with each other.
        """
        labeled_df = _with_component(self.postings, components)
        long_lists = _aggregate_largest_group(
            labeled_df, F.col("component"), F.min("component"), "largest"
        )
        labeled_df = lookup_join(
            labeled_df,
            long_lists,
            ["token", "count"],
            spread_by=["doc_id"],
            counts=long_lists,
        )
        labeled_df = materialize(labeled_df, "placed")

        in_largest = F.col("component") == F.col("largest")
        token = F.col("token")
        join_keys = F.array(token, F.bitwise_not(token))
        probe_df = labeled_df.withColumn(
            "token", F.explode(F.when(in_largest, F.array(token)).otherwise(join_keys))
        )
        index_df = labeled_df.withColumn(
            "token", F.when(in_largest, F.bitwise_not(token)).otherwise(token)
        )
        token_matches = self._meetings(
            probe_df, index_df, long_lists.withColumn("token", F.explode(join_keys))
        )
        return token_matches.filter(F.col("component") != F.col("other_component"))

    def _meetings(
        self, probe_df: DataFrame, index_df: DataFrame, long_lists: DataFrame
    ) -> DataFrame:
        """Return one row per prefix token a document shares with a smaller one, after length and position filtering."""
        size = F.col("size")
        other_size = F.col("other_size")
        # The overlap must cover a larger fraction of the smaller set, so indexing a shorter prefix is enough.
        index_df = index_df.filter(_can_reach_overlap(self._least_overlap(size, size)))
        column_mapping = {"token": "token", "doc_id": "other_id"}
        other_df = index_df.toDF(
            *(column_mapping.get(name, f"other_{name}") for name in index_df.columns)
        )
        is_smaller = (other_size < size) | (
            (other_size == size) & (F.col("other_id") < F.col("doc_id"))
        )
        joined_df = many_to_many_join(
            probe_df, other_df, ["token"], long_lists, _TILE_SIDE
        )
        return joined_df.filter(is_smaller & self._may_link())

    def _may_link(self) -> Column:
        size = F.col("size")
        other_size = F.col("other_size")
        min_overlap = self._least_overlap(size, other_size)
        remaining_tokens = F.least(
            size - F.col("position"), other_size - F.col("other_position")
        )
        position_filter = (
            F.least("ahead", "other_ahead", F.col("matches") - 1) + remaining_tokens
            >= min_overlap
        )
        return (
            (F.col("doc_id") != F.col("other_id"))
            & (F.least(size, other_size) >= min_overlap)
            & position_filter
        )

    def _least_overlap(self, size: Column, other_size: Column) -> Column:
        return _ceil_multiply(
            self._similarity / (1 + self._similarity), size + other_size
        )

    @staticmethod
    def _candidates(token_matches: DataFrame) -> DataFrame:
        match_counts = token_matches.groupBy("doc_id", "other_id", "matches").count()
        return match_counts.filter(F.col("count") >= F.col("matches")).select(
            "doc_id", "other_id"
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "candidates")
        doc_ids = pairs.select(F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
        counts = materialize(doc_ids.groupBy("doc_id").count(), "partners")
        # Full shingle sets are larger than the texts, so recompute them only for documents in a candidate pair.
        shingles = filter_to_ids(self._documents, counts).select(
            "doc_id", shingle_set("text", self._width).alias("set")
        )
        with small_batches(shingles):
            shingles = materialize(shingles, "sets")

        def join_shingles(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, shingles, ["doc_id"], "inner", spread_by=["other_id"], counts=counts
            )

        joined_df = join_shingles(
            join_shingles(pairs).selectExpr(
                "other_id AS doc_id", "doc_id AS other_id", "set AS other_set"
            )
        )
        overlaps = joined_df.select(
            "doc_id",
            "other_id",
            F.size(F.array_intersect("set", "other_set"))
            .cast("long")
            .alias("intersection"),
            (F.size("set") + F.size("other_set") - F.col("intersection")).alias(
                "union"
            ),
        )
        # Materialize before filtering so Spark does not recompute the intersection for the predicate.
        min_overlap = _ceil_multiply(self._similarity, F.col("union"))
        return materialize(overlaps, "overlaps").filter(
            F.col("intersection") >= min_overlap
        )


def _can_reach_overlap(overlap: Column) -> Column:
    """Check whether a posting can be among the first matches of a pair that shares ``overlap`` shingles."""
    return (
        F.least("ahead", F.lit(MAX_MATCHES - 1)) + F.col("size") - F.col("position")
        >= overlap
    )


def _aggregate_largest_group(
    postings: DataFrame, group_key: Column, agg_expr: Column, name: str
) -> DataFrame:
    """Return each long posting list's ``token`` and ``count``, with ``agg_expr`` computed over its largest group."""
    groups = postings.filter(F.col("count") >= _LONG_LIST_THRESHOLD).groupBy(
        "token", "count", group_key
    )
    group_stats = groups.agg(
        F.struct(F.count("*"), agg_expr.alias(name)).alias("sized")
    )
    return materialize(
        group_stats.groupBy("token", "count").agg(F.max("sized")[name].alias(name)),
        "lists",
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = df.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined_df.select(
        *df.columns, F.coalesce("component", "doc_id").alias("component")
    )


def _ceil_multiply(share: Fraction, count: Column) -> Column:
    return F.call_function(
        "div", count * share.numerator + share.denominator - 1, F.lit(share.denominator)
    )
