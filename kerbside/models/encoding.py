"""Encode categorical patient attributes as numeric model features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import text_literal
from kerbside.operators.joins import fits_broadcast, lookup_join
from kerbside.operators.ordered import with_running_totals
from kerbside.operators.profiling import count_values
from kerbside.sources.layouts import PATIENT_CATEGORIES, PATIENT_KEYS
from kerbside.sources.tables import read_table
from kerbside.targets import FolderTarget, Target, scratch_target

CATEGORY_INDEX = "PATIENT_CATEGORY_INDEX"
INDEXED_PATIENTS = "PATIENT_INDEXED"
HASHED_PATIENTS = "PATIENT_HASHED"

NUM_HASH_FEATURES = 2**18


def fit_category_index(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Index each attribute's categories from 0, ordered by descending frequency and then by value, with nulls last.

    The mapping stays distributed, whereas Spark's ``StringIndexer`` would collect all categories on the driver.
    """
    order = [F.isnull("category"), F.desc("row_count"), F.col("category")]
    counts = count_values(df, attributes, "attribute", "category").withColumn(
        "categories", F.lit(1)
    )
    ranked = with_running_totals(counts, ["attribute"], order, ["categories"])
    return ranked.selectExpr(
        "attribute",
        "category",
        "row_count",
        "int(categories_so_far - 1) AS category_index",
    )


def apply_category_index(
    df: DataFrame, mapping: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add ``<attribute>_index`` columns from a fitted mapping. Null and unseen categories get the next unused index."""
    non_null_mapping = mapping.filter("category IS NOT NULL")
    cardinalities = dict(non_null_mapping.groupBy("attribute").count().collect())
    can_broadcast = fits_broadcast(non_null_mapping)
    indexed = df
    for attribute in attributes:
        attribute_mapping = non_null_mapping.filter(
            f"attribute = {text_literal(attribute)}"
        )
        lookup = attribute_mapping.selectExpr(
            f"category AS {attribute}", f"category_index AS {attribute}_index"
        )
        indexed = lookup_join(indexed, lookup, [attribute], "left", can_broadcast)
    default_indices = {
        f"{attribute}_index": cardinalities.get(attribute, 0)
        for attribute in attributes
    }
    return indexed.fillna(default_indices).select(*df.columns, *default_indices)


def index_patient_categories(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Fit the patient category index, write the mapping and the indexed records, and return the mapping."""
    target = target or scratch_target(spark, "category-index")
    patients = read_table(spark, data_dir, "patients").select(
        *PATIENT_KEYS, *PATIENT_CATEGORIES
    )
    target.overwrite(CATEGORY_INDEX, fit_category_index(patients, PATIENT_CATEGORIES))
    mapping = target.read(CATEGORY_INDEX)
    target.overwrite(
        INDEXED_PATIENTS,
        apply_category_index(patients, mapping, PATIENT_CATEGORIES).drop(
            *PATIENT_CATEGORIES
        ),
    )
    return mapping


def with_hashed_features(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Add ``features``, a sparse vector that counts the row's non-null categories per hash slot."""
    return FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=list(attributes), outputCol="features"
    ).transform(df)


def hash_patient_features(
    spark: SparkSession, data_dir: str, target: FolderTarget | None = None
) -> DataFrame:
    """Write each patient record as a fixed-length feature vector, and return the hash slot of each category."""
    target = target or scratch_target(spark, "hashed-features")
    patients = read_table(spark, data_dir, "patients")
    vectors = with_hashed_features(patients, PATIENT_CATEGORIES)
    target.overwrite(HASHED_PATIENTS, vectors.select(*PATIENT_KEYS, "features"))

    # Find each category's slot by hashing a row in which all other attributes are null.
    categories = count_values(
        patients, PATIENT_CATEGORIES, "attribute", "category"
    ).filter("category IS NOT NULL")
    attribute_exprs = [
        f"if(attribute = '{name}', category, null) AS {name}"
        for name in PATIENT_CATEGORIES
    ]
    single_category_df = categories.selectExpr("*", *attribute_exprs)
    slot = F.unwrap_udt("features")["indices"][0].alias("slot")
    return with_hashed_features(single_category_df, PATIENT_CATEGORIES).select(
        "attribute", "category", slot, "row_count"
    )
