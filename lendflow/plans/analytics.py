"""Reports over the feature mart: manifest, summaries, segment rates,
single-feature AUCs, one-hot positions and approximate statistics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.operators.metrics import roc_auc
from lendflow.operators.ranking import running_totals
from lendflow.plans.mart import ID_COLUMNS, LABEL

LABEL_NAMES = (LABEL, "default_flag")
# Features with at most this many values have them sent to every task.
FEW_VALUES = 20_000
NON_FEATURES = set(ID_COLUMNS) | set(LABEL_NAMES)


def resolve_label(df: DataFrame) -> str:
    """``target_default_flag`` if present, else ``default_flag``, else fail naming both."""
    for name in LABEL_NAMES:
        if name in df.columns:
            return name
    raise ValueError(f"no label column: expected {LABEL_NAMES[0]} or {LABEL_NAMES[1]}")


def feature_roles(schema: T.StructType) -> list[tuple[str, str, str]]:
    """(feature, role, source_type) for every model feature of a mart schema."""
    out = []
    for field in schema.fields:
        if field.name in NON_FEATURES:
            continue
        dt = field.dataType
        if isinstance(dt, T.StringType):
            role = "categorical"
        elif isinstance(dt, (T.NumericType, T.BooleanType)):
            role = "numeric"
        else:
            continue
        out.append((field.name, role, dt.simpleString()))
    return out


def categorical_features(df: DataFrame) -> list[str]:
    return [f for f, role, _ in feature_roles(df.schema) if role == "categorical"]


def numeric_features(df: DataFrame) -> list[str]:
    return [f for f, role, _ in feature_roles(df.schema) if role == "numeric"]


def manifest(mart: DataFrame) -> DataFrame:
    """One row per model feature with its role and Spark SQL type."""
    return mart.sparkSession.createDataFrame(
        feature_roles(mart.schema), "feature string, role string, source_type string"
    )


def summary(mart: DataFrame) -> DataFrame:
    """Rows, columns, classes and positives of the labelled rows, and feature counts by role."""
    label = resolve_label(mart)
    roles = [r for _, r, _ in feature_roles(mart.schema)]
    y = F.col(label).cast("int")
    return mart.where(y.isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(mart.columns)).cast("int").alias("columns"),
        F.count_distinct(y).cast("int").alias("classes"),
        F.count_if(y == 1).cast("bigint").alias("positives"),
        F.lit(roles.count("numeric")).cast("int").alias("numeric_features"),
        F.lit(roles.count("categorical")).cast("int").alias("categorical_features"),
    )


def customer_summary(mart: DataFrame) -> DataFrame:
    """Applications, defaults and default rate per customer, with its loan type and state.

    A grouped aggregation with map-side partial sums, so a customer holding a
    large share of applications adds no hot task.
    """
    return mart.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("defaults"),
        F.max("loan_type").alias("loan_type"),
        F.max("state").alias("state"),
    ).select(
        "customer_id", "applications", "defaults",
        (F.col("defaults") / F.col("applications")).alias("default_rate"), "loan_type", "state",
    )


def stack_columns(mart: DataFrame, columns: list[str], value_type: str, keep: tuple[str, ...]) -> DataFrame:
    """One narrow (feature, value) row per row and column, values cast to one type."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast(value_type).alias("value"))
                      for c in columns])
    return mart.select(*keep, F.explode(pairs).alias("__p")).select(*keep, "__p.feature", "__p.value")


def segment_default_rates(mart: DataFrame) -> DataFrame:
    """Applications, defaults and default rate for every value of every text feature."""
    stacked = stack_columns(mart, categorical_features(mart), "string", (LABEL,))
    return stacked.groupBy("feature", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.count_if(F.col(LABEL) == 1).cast("bigint").alias("defaults"),
    ).withColumn("default_rate", F.col("defaults") / F.col("applications"))


def univariate_auc(mart: DataFrame) -> DataFrame:
    """Exact ROC AUC of each numeric feature used alone as a default score.

    Decimals are compared by exact value, other numbers and booleans (0/1)
    as doubles.
    """
    roles = feature_roles(mart.schema)
    decimals = [f for f, r, t in roles if r == "numeric" and t.startswith("decimal")]
    others = [f for f, r, t in roles if r == "numeric" and not t.startswith("decimal")]
    frames = []
    for cols, vtype in ((decimals, "decimal(38,6)"), (others, "double")):
        if cols:
            stacked = stack_columns(mart, cols, vtype, (LABEL,))
            frames.append(roc_auc(stacked, ["feature"], "value", LABEL))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def binned_auc(mart: DataFrame, bins: int = 2048, relative_error: float = 1e-4) -> DataFrame:
    """Approximate per-feature ROC AUC from equal-frequency bins of each numeric feature.

    Bin edges are approximate quantiles per feature (a table of at most
    ``bins`` edges per feature, whatever the row count); a ``Bucketizer``
    then replaces each value by its bin, so only pairs inside one bin are
    approximated (counted half).
    """
    from pyspark.ml.feature import Bucketizer

    feats = numeric_features(mart)
    doubles = mart.select(LABEL, *[F.col(f).cast("double").alias(f) for f in feats])
    stacked = stack_columns(doubles, feats, "double", (LABEL,)).where(F.col("value").isNotNull())
    # A feature without any value still needs one edge to cut at.
    probs = [i / bins for i in range(1, bins)]
    edges = dict(
        stacked.groupBy("feature")
        .agg(F.percentile_approx("value", probs, int(1 / relative_error)).alias("edges"))
        .collect()
    )
    splits = [[float("-inf"), *sorted(set(edges.get(f) or [0.0])), float("inf")] for f in feats]
    binned = Bucketizer(splitsArray=splits, inputCols=feats, outputCols=[f"__bin_{f}" for f in feats],
                        handleInvalid="keep").transform(doubles)
    bin_cols = binned.select(LABEL, *[F.when(F.col(f).isNotNull(), F.col(f"__bin_{f}")).alias(f) for f in feats])
    return roc_auc(stack_columns(bin_cols, feats, "double", (LABEL,)), ["feature"], "value", LABEL)


def one_hot_positions(mart: DataFrame) -> DataFrame:
    """One row per (application, text feature) with its category's indicator position.

    Positions are the category's rank among the feature's distinct non-NULL
    values; a NULL value has no position (an all-zero indicator).  The positions
    of features with at most ``FEW_VALUES`` values go to every task, so rows that share
    a frequent value need not meet in one; only the other features are shuffled.
    """
    feats = categorical_features(mart)
    stacked = stack_columns(mart, feats, "string", ID_COLUMNS)
    cats = stacked.where(F.col("value").isNotNull()).select("feature", "value").distinct() \
        .withColumn("__one", F.lit(1))
    ranked = running_totals(cats, ["feature"], ["value"], ["__one"])
    width = dict(cats.groupBy("feature").agg(F.count(F.lit(1)).cast("int")).collect())
    few = [f for f in feats if width.get(f, 0) <= FEW_VALUES]
    positions = ranked.select("feature", "value", F.col("__one_before").cast("int").alias("position"))
    parts = []
    for names, sent in ((few, F.broadcast), ([f for f in feats if f not in few], lambda table: table)):
        if names:
            widths = F.create_map(*[F.lit(x) for f in names for x in (f, width.get(f, 0))])
            parts.append(stack_columns(mart, names, "string", ID_COLUMNS)
                         .join(sent(positions.where(F.col("feature").isin(names))), ["feature", "value"], "left")
                         .select(*ID_COLUMNS, "feature", F.col("value").alias("category"), widths[F.col("feature")].alias("width"), "position"))
    return reduce(DataFrame.unionByName, parts)


def income_quantiles(customers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of annual income per employment type."""
    known = customers.where(F.col("annual_income_amt").isNotNull())
    q = F.percentile_approx(F.col("annual_income_amt").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return known.groupBy("employment_type").agg(F.count(F.lit(1)).cast("bigint").alias("customers"), q.alias("q")) \
        .select("employment_type", "customers", *[F.col("q")[i].alias(n) for i, n in
                                                   enumerate(("p25", "p50", "p75", "p90"))])


def customers_by_state(mart: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact applications and estimated distinct customers per state (HyperLogLog++)."""
    return mart.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("applications"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"),
    )
