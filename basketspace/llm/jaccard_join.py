"""Near-duplicate detection by an exact Jaccard join of word n-grams (PPJoin+, Xiao et al. 2008).

With shingles sorted by ascending frequency, two similar sets share a shingle within short prefixes.
Sets are joined on those shingles, and length and positional filters prune pairs during the join.
Each remaining candidate pair goes through the suffix filter and is then verified once.

Identical sets are deduplicated before the join. To find connected components, each set is first
compared with the most central set (the pivot) of each of its prefix shingles. The full join then
skips pairs that are already connected, so a large cluster of near duplicates takes linear rather
than quadratic work. Such a cluster shares its digest, shingles and pivot, so joins on these keys
are salted.

A set holds the distinct ``width``-word shingles of a text, with ASCII letters lowercased. A shorter
text is one shingle; a null or blank text has none and matches nothing. Shingles are compared by
56-bit hashes. Rows with a null id are dropped, and rows that share an id are treated as one
document in the similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from basketspace.llm.corpus import store
from basketspace.llm.hot_keys import salted_join
from basketspace.llm.shingle_sets import build_shingle_sets
from basketspace.operators.components import connected_components
from basketspace.operators.tasks import Arrays, map_batches
from basketspace.session import enable_skew_join_optimization
from basketspace.sources.workspace import materialize

SHINGLE_WIDTH = 5
MIN_JACCARD_PERCENT = 80
SUFFIX_DEPTH = 2
SIMILAR_PAIRS_SCHEMA = "a bigint, b bigint, overlap bigint, jaccard double"


class JaccardJoin:
    """A self-join matching documents with a shingle Jaccard similarity of at least ``percent``."""

    def __init__(
        self,
        documents: DataFrame,
        width: int = SHINGLE_WIDTH,
        percent: int = MIN_JACCARD_PERCENT,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("the width must be positive and the percentage 1 to 100")
        enable_skew_join_optimization(documents.sparkSession)
        self._percent = percent
        self._rows = store(
            _with_representatives(build_shingle_sets(documents, width, percent))
        )
        self._sets = self._rows.filter(col("tokens").isNotNull())

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with an equal set)."""
        return self._rows.select("doc_id", col("size").alias("n_shingles"), "set_id")

    def links(self) -> DataFrame:
        """Return all similar pairs of distinct sets: ids ``a`` < ``b``, ``overlap``, ``jaccard``."""
        return self._links_between(self._sets.withColumn("group", col("set_id")))

    def components(self) -> DataFrame:
        """Return :meth:`members` with ``component_id``, the connected component's smallest id."""
        postings = self._postings(self._sets.withColumn("group", col("set_id")))
        pivot_edges = store(
            self._verify(_with_group_min(postings, "token", col("x"), "y", "x.row"))
        )
        label = coalesce("component", "set_id")
        groups = (
            self._sets.select("set_id")
            .distinct()
            .join(_assign_components(pivot_edges), "set_id", "left")
        )
        groups = materialize(groups.select("set_id", label.alias("group")))
        cross_group_edges = self._links_between(self._sets.join(groups, "set_id"))
        components = _assign_components(
            cross_group_edges.select("a", "b").union(groups)
        )
        labelled = salted_join(self.members(), components, "set_id", "doc_id", "left")
        return labelled.select(
            "doc_id", "n_shingles", label.alias("component_id"), "set_id"
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Return one posting per shared prefix ``token``, with the filter inputs in ``x``."""
        size, n_shared = col("size"), F.size("tokens")
        min_overlap = floor((size * self._percent + 99) / 100)
        prefix = F.slice("tokens", 1, (n_shared - min_overlap + 1).cast("int"))
        previous = array_prepend(prefix, lit(None).cast("bigint"))
        token_pairs = arrays_zip(prefix.alias("token"), previous.alias("previous"))
        entries = sets.select(
            "row", "group", size, n_shared.alias("shared"), posexplode(token_pairs)
        )
        position = (size - col("shared") + col("pos")).alias("position")
        posting = struct(position, "row", "group", "size", "col.previous").alias("x")
        return entries.select("col.token", posting).filter(col("token").isNotNull())

    def _links_between(self, sets: DataFrame) -> DataFrame:
        """Return all similar pairs of sets with different ``group`` values.

        Such a pair has a set outside a token's largest group, so only those sets need to probe.
        """
        postings = materialize(self._postings(sets))
        group_counts = postings.groupBy("token", "x.group").count().groupBy("token")
        largest_group = F.max(struct("count", "group"))["group"].alias("largest")
        token_stats = group_counts.agg(
            largest_group, F.count("*").alias("groups"), F.sum("count").alias("count")
        )
        cross_group_tokens = materialize(token_stats.filter(col("groups") > 1))
        join_on_token = partial(
            salted_join, key="token", spread_by="x.row", counts=cross_group_tokens
        )
        postings = materialize(
            join_on_token(postings, cross_group_tokens.select("token", "largest"))
        )
        probes = postings.filter(col("x.group") != col("largest"))
        pairs = join_on_token(postings, probes.select("token", col("x").alias("y")))
        dedup_condition = (col("x.group") == col("largest")) | (
            col("x.row") < col("y.row")
        )
        return self._verify(pairs.filter(dedup_condition))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Verify pairs of postings ``x`` and ``y`` that share a token and return the matches."""
        x, y = col("x"), col("y")
        endpoints = [
            struct(side.row, (side.size - side.position).alias("rest"))
            for side in (x, y)
        ]
        endpoints = [
            endpoint.cast("struct<row:bigint,rest:bigint>") for endpoint in endpoints
        ]
        enriched = candidates = materialize(
            pairs.filter((x.group != y.group) & _is_candidate_pair(x, y, self._percent))
            .select(least(*endpoints).alias("x"), greatest(*endpoints).alias("y"))
            .groupBy(x.row.alias("x_row"), y.row.alias("y_row"))
            .agg(F.max(x.rest).alias("x_rest"), F.max(y.rest).alias("y_rest"))
        )
        sets = self._sets.select("row", "set_id", "size", "tokens")
        for side, other in ("xy", "yx"):
            aliased_sets = sets.toDF(*(f"{side}_{name}" for name in sets.columns))
            counts = candidates.groupBy(f"{side}_row").count()
            enriched = salted_join(
                enriched, aliased_sets, f"{side}_row", f"{other}_row", counts=counts
            )
        return map_batches(
            enriched, partial(_verify_batch, self._percent), SIMILAR_PAIRS_SCHEMA
        )


def _with_representatives(sets: DataFrame) -> DataFrame:
    """Add ``set_id`` to each row. Among equal matchable sets, only the first keeps its tokens."""
    is_matchable = F.size("tokens") > 0
    # A set with a unique shingle cannot be a duplicate of another set.
    digest = unhex(sha2(col("tokens").cast("string"), 256))
    dedup_key = when(F.size("tokens") == col("size"), digest)
    dedup_key = dedup_key.otherwise(col("row").cast("string").cast("binary"))
    matchable = sets.filter(is_matchable).withColumn("identity", dedup_key)
    with_representative = _with_group_min(
        matchable, "identity", struct("doc_id", "row"), "first", "row"
    )
    tokens = when(col("row") == col("first.row"), col("tokens"))
    singletons = sets.filter(~is_matchable).select(
        "row", "doc_id", "size", "doc_id", lit(None)
    )
    result_df = with_representative.select(
        "row", "doc_id", "size", "first.doc_id", tokens
    ).union(singletons)
    return result_df.toDF("row", "doc_id", "size", "set_id", "tokens")


def _with_group_min(
    df: DataFrame, key: str, value: Column, output_col: str, spread_by: str
) -> DataFrame:
    """Add the minimum ``value`` per ``key`` to each row as ``output_col``."""
    count = F.count("*").alias("count")
    min_df = materialize(df.groupBy(key).agg(F.min(value).alias(output_col), count))
    return salted_join(df, min_df.drop("count"), key, spread_by, counts=min_df)


def _assign_components(edges: DataFrame) -> DataFrame:
    """Map each ``set_id`` in ``edges`` to its ``component``, the smallest id connected to it."""
    return connected_components(edges).select(col("node").alias("set_id"), "component")


def _is_candidate_pair(x: Column, y: Column, percent: int) -> Column:
    """Check whether two sets can meet the threshold with this token as their first shared token."""
    length_filter = 100 * least(x.size, y.size) >= percent * greatest(x.size, y.size)
    max_overlap = least(x.size - x.position, y.size - y.position)
    positional_filter = (100 + percent) * max_overlap >= percent * (x.size + y.size)
    return (
        length_filter
        & positional_filter
        & coalesce(x.previous != y.previous, lit(True))
    )


def _verify_batch(percent: int, pairs: pa.RecordBatch) -> Iterator[Arrays]:
    size_sums = pairs["x_size"].to_numpy() + pairs["y_size"].to_numpy()
    min_overlap = -(-percent * size_sums // (100 + percent))
    overlaps = np.zeros(len(pairs), np.int64)
    for i, (left, right) in enumerate(
        zip(_suffixes(pairs, "x"), _suffixes(pairs, "y"))
    ):
        max_difference = len(left) + len(right) - 2 * min_overlap[i]
        if (
            symmetric_difference_lower_bound(left, right, SUFFIX_DEPTH)
            <= max_difference
        ):
            overlaps[i] = len(np.intersect1d(left, right, assume_unique=True))
    is_similar = overlaps >= min_overlap
    ids = (
        pairs["x_set_id"].to_numpy()[is_similar],
        pairs["y_set_id"].to_numpy()[is_similar],
    )
    yield {
        "a": np.minimum(*ids),
        "b": np.maximum(*ids),
        "overlap": overlaps[is_similar],
        "jaccard": (overlaps / (size_sums - overlaps))[is_similar],
    }


def _suffixes(pairs: pa.RecordBatch, side: str) -> Iterator[np.ndarray]:
    """Yield one side's tokens for each pair, starting at the first shared token."""
    token_lists = pairs[f"{side}_tokens"]
    suffix_lengths = pairs[f"{side}_rest"].to_numpy()
    tokens = token_lists.values.to_numpy()
    end_offsets = token_lists.offsets.to_numpy()[1:]
    return (
        tokens[end - length : end] for end, length in zip(end_offsets, suffix_lengths)
    )


def symmetric_difference_lower_bound(
    left: np.ndarray, right: np.ndarray, depth: int
) -> int:
    """Return a lower bound on the symmetric difference size of two sorted arrays (suffix filter).

    Both are split at the middle token of ``left``; on each side of the split, they differ by at
    least the difference in their lengths.
    """
    if not (depth and len(left) and len(right)):
        return abs(len(left) - len(right))
    middle = len(left) // 2
    split = int(right.searchsorted(left[middle]))
    found = int(split < len(right) and right[split] == left[middle])
    below = symmetric_difference_lower_bound(left[:middle], right[:split], depth - 1)
    above = symmetric_difference_lower_bound(
        left[middle + 1 :], right[split + found :], depth - 1
    )
    return below + above + 1 - found
