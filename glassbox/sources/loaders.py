"""Cleaning raw intake into modelling tables.

Each loader reads one raw table with its declared schema and returns a
DataFrame with one row per entity. Duplicates are removed with keyed
aggregates (hash aggregate with map-side combine), never with a window over
the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyed import keyed_category, keyed_normal
from .tables import nan_to_null, read_table

# ---------------------------------------------------------------- wages

WAGE_KEY = "respondent_id"
WAGE_NUMERIC = ["EDUCATION", "EXPERIENCE", "AGE"]
WAGE_CATEGORICAL = ["RACE", "OCCUPATION", "SECTOR", "MARR", "UNION", "SEX", "SOUTH"]
WAGE_FEATURES = ["EDUCATION", "EXPERIENCE", "AGE", *WAGE_CATEGORICAL]
# The hourly-wage sentinel that marks an unusable interview.
WAGE_SENTINEL = 999.99


def q(name: str) -> Column:
    """A column by name, quoted so names such as ``UNION`` or ``a-b`` work."""
    return F.col(f"`{name}`")


def wage_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw wage interviews with exact repeats counted once.

    Rows that share ``respondent_id`` are copies, so one row per key is kept
    (a keyed aggregate, cheaper than comparing whole rows).
    """
    raw = read_table(spark, data_dir, "wage_survey")
    return raw.dropDuplicates([WAGE_KEY]).withColumn("WAGE", nan_to_null("WAGE"))


def wage_problem(wage: Column | None = None) -> Column:
    """Why an interview cannot be used for a log-wage fit, or NULL if it can."""
    w = wage if wage is not None else q("WAGE")
    missing = [F.when(q(c).isNull(), F.lit(c)) for c in WAGE_FEATURES]
    return (
        F.when(w.isNull(), F.lit("missing WAGE"))
        .when(w <= 0, F.lit("non-positive WAGE"))
        .when(w == F.lit(WAGE_SENTINEL), F.lit("sentinel WAGE"))
        .when(
            F.concat_ws(",", *missing) != "",
            F.concat(F.lit("missing feature: "), F.concat_ws(",", *missing)),
        )
    )


def wage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid wage interviews: positive, non-sentinel WAGE and all ten features
    present, with ``log10_wage``."""
    rows = wage_interviews(spark, data_dir)
    return rows.filter(wage_problem().isNull()).select(
        WAGE_KEY,
        *[q(c) for c in WAGE_NUMERIC],
        *[q(c) for c in WAGE_CATEGORICAL],
        "WAGE",
        F.log10("WAGE").alias("log10_wage"),
    )


def wage_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interviews rejected for a log-wage fit, with the reason."""
    rows = wage_interviews(spark, data_dir)
    return rows.withColumn("reason", wage_problem()).filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- census

CENSUS_KEY = "person_id"
CENSUS_NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CENSUS_TEXT = [
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
    "race",
    "sex",
    "native_country",
]
CENSUS_RAW_COLUMNS = [
    "person_id",
    "enumeration_area",
    *CENSUS_NUMERIC,
    *CENSUS_TEXT,
    "class",
    "collected_at",
    "loaded_at",
    "source_file",
    "remarks",
]


def latest_versions(df: DataFrame, key: str, version: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``max_by`` over a struct is a hash aggregate with partial aggregation, so
    a person reloaded many times costs one buffer, not a sorted window.
    """
    packed = F.struct(*[F.col(f"`{c}`").alias(c) for c in columns])
    latest = df.groupBy(key).agg(F.max_by(packed, F.col(version)).alias("_row"))
    return latest.select(*[F.col(f"_row.`{c}`").alias(c) for c in columns])


def census_latest(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Each person's latest loaded version (exact repeats count once),
    carrying only ``columns`` through the shuffle."""
    raw = read_table(spark, data_dir, "census_income")
    keep = list(columns or CENSUS_RAW_COLUMNS)
    for needed in (CENSUS_KEY, "loaded_at"):
        if needed not in keep:
            keep.append(needed)
    return latest_versions(raw, CENSUS_KEY, "loaded_at", keep)


def income_label(klass: Column | None = None) -> Column:
    """1 for '>50K', 0 for '<=50K' after trimming and dropping one trailing
    '.', NULL for anything else."""
    c = F.trim(klass if klass is not None else F.col("class"))
    c = F.when(c.endswith("."), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
    return F.when(c == ">50K", F.lit(1)).when(c == "<=50K", F.lit(0)).cast("int")


def normalised_text(column: str) -> Column:
    """Trimmed, lower-case text; '?' and empty text become NULL."""
    t = F.lower(F.trim(F.col(column)))
    return F.when((t == "?") | (t == ""), F.lit(None).cast("string")).otherwise(t)


def census_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per person with normalised text, NaN as NULL, the
    integer ``label`` (NULL when unreadable), and the enumeration area."""
    cols = [CENSUS_KEY, *CENSUS_NUMERIC, *CENSUS_TEXT, "class", "collected_at", "loaded_at", "enumeration_area"]
    latest = census_latest(spark, data_dir, cols)
    return latest.select(
        CENSUS_KEY,
        *[nan_to_null(c).alias(c) for c in CENSUS_NUMERIC],
        *[normalised_text(c).alias(c) for c in CENSUS_TEXT],
        income_label().alias("label"),
        "collected_at",
        "loaded_at",
        "enumeration_area",
        F.col("class").alias("raw_class"),
    )


def census_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest versions with a readable label; numeric features NaN-free but
    possibly NULL."""
    latest = census_latest(spark, data_dir, [CENSUS_KEY, *CENSUS_NUMERIC, "class", "enumeration_area"])
    return latest.select(
        CENSUS_KEY,
        *[nan_to_null(c).alias(c) for c in CENSUS_NUMERIC],
        income_label().alias("label"),
        "enumeration_area",
    ).where(F.col("label").isNotNull())


def census_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows for the income model: readable label and all six numeric
    features present."""
    complete = F.lit(True)
    for c in CENSUS_NUMERIC:
        complete = complete & F.col(c).isNotNull()
    return census_labelled_rows(spark, data_dir).where(complete)


# ---------------------------------------------------------------- passengers

PASSENGER_KEY = "passenger_id"


def passenger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with exact repeats counted once (rows sharing a
    ``passenger_id`` are copies), the modelling columns, NaN as NULL and an
    integer ``survived``."""
    raw = read_table(spark, data_dir, "passenger_manifest")
    return raw.select(
        PASSENGER_KEY,
        "voyage_id",
        "pclass",
        "sex",
        "embarked",
        nan_to_null("age").alias("age"),
        "sibsp",
        "parch",
        nan_to_null("fare").alias("fare"),
        F.col("survived").cast("int").alias("survived"),
    ).dropDuplicates([PASSENGER_KEY])


def with_noise_features(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Add ``random_cat`` (uniform over 0, 1, 2) and ``random_num`` (standard
    normal), drawn from the seed and the key alone: control features that
    carry no information about any target."""
    return df.withColumn("random_cat", keyed_category(key, 3, seed, "random_cat")).withColumn(
        "random_num", keyed_normal(key, seed, "random_num")
    )


# ---------------------------------------------------------------- flowers

FLOWER_KEY = "specimen_id"
FLOWER_FEATURES = ["sepal_width_cm", "petal_width_cm"]


def flower_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens with both width measurements present."""
    raw = read_table(spark, data_dir, "flower_measurements")
    return raw.select(
        FLOWER_KEY,
        *[nan_to_null(c).alias(c) for c in FLOWER_FEATURES],
        "target",
    ).filter(F.col("sepal_width_cm").isNotNull() & F.col("petal_width_cm").isNotNull())


# ---------------------------------------------------------------- bit patterns


def toy_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bit-pattern sets with every count positive (sets with a zero count are
    left out), one row per cell."""
    raw = read_table(spark, data_dir, "bit_patterns")
    complete = raw.groupBy("pattern_set").agg(F.min("n_rows").alias("_min_n"))
    return raw.join(complete.filter(F.col("_min_n") > 0).select("pattern_set"), "pattern_set", "left_semi")


def expand_patterns(patterns: DataFrame) -> DataFrame:
    """Each (pattern, count) row becomes ``count`` identical rows numbered
    ``copy`` = 1..count; a zero count yields nothing."""
    return patterns.filter(F.col("n_rows") > 0).select(
        "pattern_set",
        "x0",
        "x1",
        "y",
        F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("copy"),
    )
