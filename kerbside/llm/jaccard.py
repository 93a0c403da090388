"""Near-duplicate clustering with an exact Jaccard similarity join over word shingles (PPJoin+; Xiao et al., 2008).

Shingles are counted over the whole corpus and each set is sorted by ascending frequency. Similar sets share a shingle
in their prefixes, so prefixes are joined on their shingles. The length and positional filters are part of that join.
The suffix filter and the exact overlap count follow, once per pair.

A large cluster of near duplicates would make the join quadratic, although one edge per member is enough to connect it.
Identical sets are therefore reduced to one representative, and each posting list is first joined with a single pivot,
repeating while the estimated pair count stays high. The full join then runs between documents that are still in
different groups. A pair is skipped only if it is already connected, so the groups are exactly the connected components
of the full similarity graph.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.blocks import Blocks
from kerbside.llm.documents import get_document_texts
from kerbside.llm.shingles import (
    ORDERED_SET_SCHEMA,
    OrderedSet,
    block_shingles,
    ordered_sets,
)
from kerbside.llm.tasks import Batches, map_batches
from kerbside.operators.components import contract_to_stars
from kerbside.operators.joins import salted_join
from kerbside.workspace import materialize

# Pivot rounds continue while the full join would exceed this many pairs per posting and each round reduces the
# pair count by at least _MIN_GAIN.
_PAIRS_PER_POSTING = 8
_MIN_GAIN = 0.25

# Pivots are high-degree nodes by design. Above this degree, a node's edges are never sorted in a single task.
_HUB_DEGREE_THRESHOLD = 128


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, words_per_shingle: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per document.

    Words are split on ASCII whitespace and A-Z is lowercased; shingles are compared by hash. Two documents are
    connected if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``. A text with
    too few words forms a single shingle. A text that is null or has no words has no shingles and matches nothing.
    Texts are never truncated. Rows with a null id are dropped, repeated ids are deduplicated, extra columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    blocks = Blocks.of(get_document_texts(docs))
    ordered = blocks.map_with_counts(
        lambda block: block_shingles(block, words_per_shingle)[0],
        partial(
            ordered_sets, words_per_shingle=words_per_shingle, threshold=min_similarity
        ),
        ORDERED_SET_SCHEMA,
    )
    sets = materialize(ordered, "shingle-sets")
    duplicates = materialize(_find_duplicate_sets(sets), "twins")
    distinct_sets = sets.filter("tokens IS NOT NULL").join(
        duplicates, "doc_id", "left_anti"
    )
    groups = _cluster_similar_sets(distinct_sets, blocks, min_similarity).toDF(
        "representative", "group"
    )
    return (
        salted_join(
            _assign_representatives(sets, duplicates),
            groups,
            ["representative"],
            "left",
        )
        .withColumn("component_id", F.coalesce("group", "representative"))
        .select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    )


def _find_duplicate_sets(sets: DataFrame) -> DataFrame:
    """Return documents whose shingle set also occurs under a smaller id, with the smallest such id as ``first``."""
    digests = sets.select("doc_id", "digest").dropna()
    first_ids = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        salted_join(digests, first_ids, ["digest"])
        .filter("doc_id > first")
        .select("doc_id", "first")
    )


def _assign_representatives(sets: DataFrame, duplicates: DataFrame) -> DataFrame:
    return sets.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id", "size", "coalesce(first, doc_id) AS representative"
    )


def _cluster_similar_sets(
    sets: DataFrame, blocks: Blocks, threshold: Fraction
) -> DataFrame:
    """Map each document to the smallest id in its connected component (``group``), omitting the roots themselves."""
    # ``rest`` is the number of tokens from the current one to the end of the set.
    postings = sets.selectExpr(
        "doc_id", "size", "length(tokens) div 8 AS shared", "posexplode(prefix)"
    )
    postings = postings.selectExpr(
        "col AS token", "doc_id", "size", "shared - pos AS rest", "doc_id AS group"
    )
    groups = postings.select("doc_id", "group").limit(0)
    checked_pairs = postings.selectExpr("doc_id AS a", "doc_id AS b").limit(0)
    prev_pair_count, pair_budget = math.inf, 0
    for iteration in count():
        posting_lists = materialize(
            _get_active_posting_lists(postings, threshold, iteration), "prefix-lists"
        )
        pair_count, posting_count = posting_lists.selectExpr(
            "sum(weight)", "sum(length)"
        ).first()
        if not pair_count:
            return groups
        postings = salted_join(
            postings, posting_lists.select("token", "main", "pivot"), ["token"]
        )
        postings = materialize(postings, "postings")
        is_last = (
            pair_count <= pair_budget or pair_count > (1 - _MIN_GAIN) * prev_pair_count
        )
        candidates = (
            _generate_all_candidates(postings, posting_lists, threshold)
            if is_last
            else _filter_candidate_pairs(postings, "pivot", threshold)
        )
        new_pairs = materialize(
            _get_unverified_pairs(candidates, checked_pairs), "candidates"
        )
        groups = _merge_groups(
            groups,
            new_pairs.join(_verified(new_pairs, sets, blocks, threshold), ["a", "b"]),
        )
        if is_last:
            return groups
        checked_pairs = checked_pairs.union(new_pairs.select("a", "b"))
        postings = _update_posting_groups(postings, groups)
        prev_pair_count = pair_count
        pair_budget = max(pair_budget, _PAIRS_PER_POSTING * posting_count)


def _merge_groups(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by new edges. Components are computed over the groups rather than all their members."""
    merges, _ = contract_to_stars(
        edges.select("high", "low").distinct(), _HUB_DEGREE_THRESHOLD
    )
    joined = salted_join(groups, merges.toDF("group", "merged"), ["group"], "left")
    return materialize(
        joined.selectExpr("doc_id", "coalesce(merged, group) AS group").union(merges),
        "groups",
    )


def _update_posting_groups(postings: DataFrame, groups: DataFrame) -> DataFrame:
    joined = postings.drop("group", "main", "pivot").join(groups, "doc_id", "left")
    return materialize(
        joined.withColumn("group", F.coalesce("group", "doc_id")), "postings"
    )


def _get_active_posting_lists(
    postings: DataFrame, threshold: Fraction, iteration: int
) -> DataFrame:
    """Summarize the posting list of each token that can still connect different groups.

    Each row has the list's ``length``, the estimated pair count of its full join (``weight``), its largest group
    (``main``) and a ``pivot``. The first pivot is the member with the fewest rarer shingles, which is likely to be the
    original document of a cluster; later pivots are chosen pseudo-randomly.
    """
    pivot_key = (
        F.col("size") - F.col("rest")
        if iteration == 0
        else F.xxhash64("doc_id", F.lit(iteration))
    )
    by_group = postings.groupBy("token", "group").agg(
        F.count("*").cast("double").alias("members"),
        F.count_if(_in_index_prefix(threshold)).alias("indexed"),
        F.min(
            F.struct(pivot_key.alias("lead"), "doc_id", "size", "rest", "group")
        ).alias("pivot"),
    )
    posting_lists = by_group.groupBy("token").agg(
        F.count("*").alias("groups"),
        F.sum("members").alias("length"),
        F.sum("indexed").alias("indexed"),
        F.expr(
            "greatest(1, sum(members) * sum(indexed) - sum(members * indexed))"
        ).alias("weight"),
        F.max_by("group", F.struct("members", "group")).alias("main"),
        F.min("pivot").alias("pivot"),
    )
    return posting_lists.filter("groups > 1 AND indexed > 0").drop("groups", "indexed")


def _in_index_prefix(threshold: Fraction) -> Column:
    """Check whether a posting is in the index prefix.

    The smaller set of a similar pair must contain their first common token within this shorter prefix.
    """
    return F.col("rest") * (
        threshold.numerator + threshold.denominator
    ) >= 2 * threshold.numerator * F.col("size")


def _filter_candidate_pairs(
    candidates: DataFrame, other: str, threshold: Fraction
) -> DataFrame:
    """Return the pairs (``a``, ``b``) of a posting and the struct ``other`` passing the length and positional filters.

    Only pairs from different groups are kept, with their group ids as ``high`` and ``low``.
    """
    p, q = threshold.as_integer_ratio()
    length_filter = (
        F.least("size", f"{other}.size") * q >= F.greatest("size", f"{other}.size") * p
    )
    positional_filter = (
        F.least("rest", f"{other}.rest") * (p + q)
        >= (F.col("size") + F.col(f"{other}.size")) * p
    )
    return candidates.filter(
        length_filter & positional_filter & (F.col("group") != F.col(f"{other}.group"))
    ).selectExpr(
        "doc_id AS a",
        f"{other}.doc_id AS b",
        f"greatest(group, {other}.group) AS high",
        f"least(group, {other}.group) AS low",
    )


def _generate_all_candidates(
    postings: DataFrame, posting_lists: DataFrame, threshold: Fraction
) -> DataFrame:
    """Self-join the posting lists. The join key excludes pairs within a list's largest group."""
    in_main = F.col("group") == F.col("main")
    index = postings.filter(_in_index_prefix(threshold)).select(
        "token",
        in_main.alias("side"),
        F.struct("doc_id", "size", "rest", "group").alias("other"),
    )
    both_sides = F.array(F.lit(False), F.lit(True))
    sides = F.when(in_main, F.array(F.lit(False))).otherwise(both_sides)
    probes = postings.withColumn("side", F.explode(sides)).drop("main", "pivot")
    key_weights = posting_lists.select(
        "token", F.explode(both_sides).alias("side"), "weight"
    )
    candidates = salted_join(probes, index, ["token", "side"], work=key_weights)
    other_is_smaller = (
        "other.size < size OR other.size = size AND other.doc_id < doc_id"
    )
    return _filter_candidate_pairs(
        candidates.filter(other_is_smaller), "other", threshold
    )


def _get_unverified_pairs(candidates: DataFrame, checked_pairs: DataFrame) -> DataFrame:
    """Deduplicate candidates as unordered pairs and drop those that were already checked."""
    combined = candidates.unionByName(checked_pairs, allowMissingColumns=True)
    pairs = combined.groupBy(
        F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")
    ).agg(
        *(F.min(name).alias(name) for name in ("b", "high", "low")),
        F.every(F.isnotnull("high")).alias("is_new"),
    )
    return pairs.filter("is_new").selectExpr(
        "if(b = one, other, one) AS a", "b", "high", "low"
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, blocks: Blocks, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    Each set ``b`` is shuffled once per block that contains its candidates, rather than once per pair.
    """
    token_sets = sets.select("doc_id", "size", "tokens")
    build_side = token_sets.join(
        pairs.selectExpr("a AS doc_id"), "doc_id", "left_semi"
    ).select("*", blocks.block_of("doc_id"))
    probes = pairs.groupBy(blocks.block_of("a"), F.col("b").alias("doc_id")).agg(
        F.collect_list("a").alias("partners")
    )
    combined = build_side.unionByName(
        salted_join(probes, token_sets, ["doc_id"]), allowMissingColumns=True
    )

    def verify(batches: Batches) -> Batches:
        block, sets_by_id = None, {}
        for batch in batches:
            edges = []
            for row in batch.to_pylist():
                if row["block"] != block:
                    block, sets_by_id = row["block"], {}
                current_set = OrderedSet(
                    row["size"], np.frombuffer(row["tokens"], np.int64)
                )
                if row["partners"] is None:
                    sets_by_id[row["doc_id"]] = current_set
                for candidate_id in row["partners"] or ():
                    if sets_by_id[candidate_id].is_similar(current_set, threshold):
                        edges.append({"a": candidate_id, "b": row["doc_id"]})
            if edges:
                yield pa.RecordBatch.from_pylist(edges)

    build_side_first = combined.repartition("block").sortWithinPartitions(
        "block", F.isnotnull("partners")
    )
    return map_batches(build_side_first, verify, "a long, b long")
