"""Weighted interleaving of sources using proportionate-fair (Pfair) scheduling, implemented in pure Spark SQL.

Each source is split into blocks, and the mix has one block per slot. Block ``k`` of a source with weight ``w`` is
released at slot ``floor(k / w)`` and due before slot ``ceil((k + 1) / w)``. Earliest-deadline-first scheduling of
the released blocks meets all deadlines, so at every slot each source is less than one block away from its target share
(Baruah et al., "Proportionate Progress", 1996).

Weights, sizes and blocks are all DataFrames, so any number of sources is supported. Only existing blocks are
scheduled, plus one sentinel block per named source that marks where it is exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.deadlines import schedule_earliest_deadline_first
from kerbside.llm.documents import deduplicate_by_key
from kerbside.llm.tasks import get_shuffle_partitions
from kerbside.operators.joins import fits_broadcast, lookup_join
from kerbside.operators.ordered import with_running_totals
from kerbside.sources.tables import create_small_dataframe
from kerbside.workspace import materialize

# The weight under this key is shared by all unlisted sources and by documents with a null source.
OTHER_SOURCES = None

Weights = Mapping[str | None, float] | DataFrame

# Shares that cannot be represented exactly are rounded to this resolution, or finer if the smallest quota is too low.
_RESOLUTION = 1_000_000
_MIN_QUOTA = 10_000
_FINEST_RESOLUTION = 10**12
_MIN_SPAN_SLOTS = 1000

# A lane is a source's non-null scheduling key. Source names are prefixed so that the OTHER_SOURCES lane sorts last.
_NAMED_LANE, _OTHERS_LANE = "named:", "others"


def compute_temperature_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Return a ``weight`` per ``source``: its row count raised to ``exponent``, which downweights large sources.

    Every source gets its own weight, regardless of size. Rows with a null source are weighted as ``OTHER_SOURCES``.
    """
    return docs.groupBy(F.col("source").cast("string")).agg(
        F.pow(F.count("*"), F.lit(exponent)).alias("weight")
    )


def mix_sources(
    docs: DataFrame, weights: Weights, block_size: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a mix of sources, where ``weights`` are shares of the document count.

    ``weights`` is a mapping, or a DataFrame with one ``weight`` per ``source``. Integer weights are applied exactly, as
    are the shares of a mapping with a common denominator of up to a million. Other shares are rounded to the nearest
    millionth, or more finely if some are small.

    Returns ``doc_id``, ``source``, its share as ``weight``, the source's ``block`` with its ``release`` and
    ``deadline``, the block's ``slot``, the document's ``position`` and ``selected``. Each source is read in a random
    order determined by ``seed``, in blocks of ``block_size`` documents; its last block may be partial. The mix ends
    when the first named source is exhausted. Later documents are not ``selected``, but their slots still meet their
    deadlines.

    Deadline ties go to the source that sorts first. Null and unlisted sources use the ``OTHER_SOURCES`` weight, whose
    share stays empty once they are exhausted. Documents without a positive weight get no slot and are not selected;
    weights without documents are ignored. Texts are not read. Rows with a null id are dropped and the rest are
    deduplicated by id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    weights_df = _build_weight_table(docs.sparkSession, weights)
    if (
        block_size < 1
        or not weights_df.filter(
            "weight IS NULL OR weight < 0 OR weight >= double('inf')"
        ).isEmpty()
    ):
        raise ValueError(
            "the block size must be positive, and weights finite and not negative"
        )
    if not weights_df.groupBy("lane").count().filter("count > 1").isEmpty():
        raise ValueError("a source may have only one weight")
    can_broadcast = fits_broadcast(weights_df)
    deduped_df = deduplicate_by_key(
        docs.select("doc_id", F.col("source").cast("string")), content="source"
    )
    keyed_df = lookup_join(
        deduped_df, weights_df.drop("weight"), ["source"], "left", can_broadcast
    ).fillna({"lane": _OTHERS_LANE})
    ranked_df = materialize(
        _add_random_rank(keyed_df, seed).withColumn(
            "block", F.expr(f"number div {block_size}")
        ),
        "mix-order",
    )
    block_counts_df = ranked_df.groupBy("lane").agg(
        (F.max("block") + 1).alias("blocks")
    )
    quotas_df = _with_quotas(
        materialize(
            block_counts_df.join(weights_df.filter("weight > 0"), "lane"), "mix-lanes"
        )
    )
    period = quotas_df.agg(F.sum("quota")).first()[0] or 1
    timing_cols = {
        "release": F.expr(f"cast(block AS decimal(19)) * {period} div quota"),
        "deadline": F.expr(
            f"(cast(block + 1 AS decimal(19)) * {period} + quota - 1) div quota"
        ),
    }

    join_keys = ["lane", "block"]
    doc_blocks_df = lookup_join(
        ranked_df, quotas_df.select("lane", "quota"), ["lane"], "left", can_broadcast
    )
    data_blocks_df = doc_blocks_df.filter(
        f"quota IS NOT NULL AND number % {block_size} = 0"
    ).select(*join_keys, "quota")
    sentinel_blocks_df = quotas_df.filter("source IS NOT NULL").selectExpr(
        "lane", "blocks AS block", "quota"
    )
    blocks_df = data_blocks_df.unionByName(sentinel_blocks_df).withColumns(timing_cols)
    schedule_df = materialize(
        schedule_earliest_deadline_first(blocks_df, join_keys, _MIN_SPAN_SLOTS),
        "mix-schedule",
    )
    end_slot = (
        schedule_df.join(sentinel_blocks_df, join_keys).agg(F.min("slot")).first()[0]
    )
    return (
        doc_blocks_df.withColumns(timing_cols)
        .join(schedule_df, join_keys, "left")
        .select(
            "doc_id",
            "source",
            F.coalesce(F.col("quota") / period, F.lit(0.0)).alias("weight"),
            "block",
            "release",
            "deadline",
            "slot",
            (F.col("slot") * block_size + F.col("number") % block_size).alias(
                "position"
            ),
            F.coalesce(
                F.col("slot") < F.lit(end_slot), F.col("slot").isNotNull()
            ).alias("selected"),
        )
    )


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert the weights to a DataFrame of ``source``, ``weight`` and ``lane``."""
    if isinstance(weights, Mapping):
        rows = zip(
            weights,
            _try_scale_to_integers([float(weight) for weight in weights.values()]),
        )
        weights = create_small_dataframe(spark, rows, "source string, weight double")
    lane_col = F.coalesce(F.concat(F.lit(_NAMED_LANE), "source"), F.lit(_OTHERS_LANE))
    typed_df = weights.select(
        F.col("source").cast("string"), F.col("weight").cast("double")
    )
    return materialize(typed_df.withColumn("lane", lane_col), "mix-weights")


def _try_scale_to_integers(weights: list[float]) -> list[float]:
    """Scale the weights to integers if their shares have a small common denominator, or return them unchanged."""
    total = sum(weights)
    if not 0 < total < math.inf:
        return weights
    shares = [
        Fraction(weight / total).limit_denominator(_RESOLUTION) for weight in weights
    ]
    common_denominator = 1
    for share, weight in zip(shares, weights):
        common_denominator = math.lcm(common_denominator, share.denominator)
        if common_denominator > _RESOLUTION or not math.isclose(share, weight / total):
            return weights
    return [float(common_denominator * share) for share in shares]


def _with_quotas(df: DataFrame) -> DataFrame:
    """Add each lane's ``quota``, a positive integer proportional to its weight."""
    total, min_weight, all_integers = df.selectExpr(
        "sum(weight)", "min(weight)", "every(weight = rint(weight))"
    ).first()
    if total is None or (all_integers and total <= _FINEST_RESOLUTION):
        return df.withColumn("quota", F.col("weight").cast("long"))
    resolution = _RESOLUTION
    while (
        min_weight / total * resolution < _MIN_QUOTA and resolution < _FINEST_RESOLUTION
    ):
        resolution *= 10
    return df.withColumn(
        "quota",
        F.greatest(F.rint(F.col("weight") / total * resolution).cast("long"), F.lit(1)),
    )


def _add_random_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add ``number``, each document's random rank within its lane. The sort is split into many small range buckets."""
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    bucket = F.shiftright(
        sort_key, 64 - get_shuffle_partitions(df.sparkSession).bit_length()
    )
    bucketed_df = df.withColumns({"draw": sort_key, "stretch": bucket, "one": F.lit(1)})
    ranked_df = with_running_totals(
        bucketed_df, ["lane"], ["draw", "doc_id"], ["one"], block="stretch"
    )
    return ranked_df.select(*df.columns, (F.col("one_so_far") - 1).alias("number"))
