"""Census record jobs: cleaning, profiling, categorical encoding, the seeded
train/test split and per-column ROC areas. The model jobs live in
:mod:`fieldlab.plans.census_models`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlab.functions.text import stripped
from fieldlab.operators import encode, profile
from fieldlab.operators.evaluate import area_under_roc_integral
from fieldlab.session import materialize, scratch_dir, write_table
from fieldlab.sources import delimited
from fieldlab.sources.tables import read_table

# The census text features, in encoding order, and the continuous features.
TEXT_FEATURES = [
    "workclass", "education", "marital_status", "occupation",
    "relationship", "race", "gender", "native_country",
]
CONTINUOUS_FEATURES = [
    "age", "fnlwgt", "capital_gain", "educational_num", "capital_loss", "hours_per_week",
]
NUMERIC_COLUMNS = [
    "age", "fnlwgt", "educational_num", "capital_gain", "capital_loss", "hours_per_week",
]
# The two usable income labels after trimming and dropping one trailing '.'.
LOW_INCOME = "<=50K"
HIGH_INCOME = ">50K"
SPLIT_SEED = 1234
MIN_COUNTRY_COUNT = 10
RAREST_COUNTRIES = 20
AGE_BOUND = 40


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census_records")


def normalized_income():
    """Income trimmed and stripped of one trailing '.'."""
    return F.regexp_replace(stripped(F.col("income")), r"\.$", "")


def clean_and_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw records into the typed, trimmed table with ``income_high`` and the
    quarantined records whose income label is missing or unusable."""
    income = normalized_income()
    usable = income.isin(LOW_INCOME, HIGH_INCOME)
    cleaned = raw.where(usable).select(
        "record_id", "age", stripped("workclass").alias("workclass"), "fnlwgt",
        stripped("education").alias("education"), "educational_num",
        stripped("marital_status").alias("marital_status"),
        stripped("occupation").alias("occupation"), stripped("relationship").alias("relationship"),
        stripped("race").alias("race"), stripped("gender").alias("gender"),
        "capital_gain", "capital_loss", "hours_per_week",
        stripped("native_country").alias("native_country"),
        (income == HIGH_INCOME).alias("income_high"),
    )
    quarantined = raw.where(~usable | income.isNull()).withColumn(
        "reason", F.when(F.col("income").isNull(), "missing_income").otherwise("unusable_income")
    )
    return cleaned, quarantined


def census_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, trimmed census records with a normalised income label.

    They are written to the folder ``records`` of ``out_dir``, and records that are set
    aside to ``quarantine``, with the reason."""
    cleaned, quarantined = clean_and_quarantine(records(spark, data_dir))
    out_dir = out_dir or scratch_dir(spark, "census-clean")
    write_table(quarantined, f"{out_dir}/quarantine", "quarantine")
    return write_table(cleaned, f"{out_dir}/records", "records")


CENSUS_CLEAN_SQL = """
SELECT record_id, age, trim(workclass) AS workclass, fnlwgt, trim(education) AS education,
       educational_num, trim(marital_status) AS marital_status, trim(occupation) AS occupation,
       trim(relationship) AS relationship, trim(race) AS race, trim(gender) AS gender,
       capital_gain, capital_loss, hours_per_week, trim(native_country) AS native_country,
       regexp_replace(trim(income), '\\.$', '') = '>50K' AS income_high
FROM census_records
WHERE regexp_replace(trim(income), '\\.$', '') IN ('<=50K', '>50K')
"""


def census_education_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per education level, rarest first."""
    counts = profile.group_count(records(spark, data_dir), profile.trimmed("education"), "education")
    return profile.ascending_by_count(counts, "record_count", "education")


CENSUS_EDUCATION_COUNTS_SQL = """
SELECT trim(education) AS education, count(*) AS record_count
FROM census_records GROUP BY 1 ORDER BY 2, 1 NULLS FIRST
"""


def census_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records naming each native country; the NULL group reports 0."""
    counts = profile.group_count_nonnull(
        records(spark, data_dir), profile.trimmed("native_country"), "native_country", "country_count"
    )
    return profile.ascending_by_count(counts, "country_count", "native_country")


CENSUS_COUNTRY_COUNTS_SQL = """
SELECT trim(native_country) AS native_country, count(trim(native_country)) AS country_count
FROM census_records GROUP BY 1 ORDER BY 2, 1 NULLS FIRST
"""


def census_rarest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty least common native countries with their record counts."""
    known = records(spark, data_dir).where(F.col("native_country").isNotNull())
    counts = profile.group_count(known, profile.trimmed("native_country"), "native_country")
    return profile.bottom_k(counts, "record_count", "native_country", RAREST_COUNTRIES)


CENSUS_RAREST_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_count, native_country) AS INTEGER) AS rank,
       native_country, record_count
FROM (SELECT trim(native_country) AS native_country, count(*) AS record_count
      FROM census_records WHERE native_country IS NOT NULL GROUP BY 1)
ORDER BY record_count, native_country LIMIT 20
"""


def census_capital_gain_by_marital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean capital gain per marital status."""
    return profile.group_mean(
        records(spark, data_dir), profile.trimmed("marital_status"), "marital_status",
        "capital_gain", "mean_capital_gain",
    )


CENSUS_CAPITAL_GAIN_BY_MARITAL_SQL = """
SELECT trim(marital_status) AS marital_status, avg(capital_gain) AS mean_capital_gain,
       count(*) AS record_count
FROM census_records GROUP BY 1
"""


def census_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every column but record_id."""
    raw = records(spark, data_dir)
    return profile.describe_columns(raw, [c for c in raw.columns if c != "record_id"])


def _describe_sql() -> str:
    from fieldlab.sources.tables import SCHEMAS

    parts = []
    for field in SCHEMAS["census_records"].fields[1:]:
        c = field.name
        if field.dataType.typeName() == "long":
            stats = f"avg({c}) AS mean, stddev_samp({c}) AS stddev"
        else:
            stats = "CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev"
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS value_count, {stats}, "
            f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value "
            f"FROM census_records"
        )
    return "\nUNION ALL\n".join(parts)


CENSUS_DESCRIBE_SQL = _describe_sql()


def census_age_income_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per age (as text) with counts of low, high and other incomes."""
    return profile.crosstab_counts(
        records(spark, data_dir), F.col("age"), normalized_income(), [LOW_INCOME, HIGH_INCOME],
        ["low_count", "high_count"], "age_income", other="other_count",
    )


CENSUS_AGE_INCOME_CROSSTAB_SQL = """
SELECT coalesce(CAST(age AS VARCHAR), 'null') AS age_income,
       count(*) FILTER (WHERE regexp_replace(trim(income), '\\.$', '') = '<=50K') AS low_count,
       count(*) FILTER (WHERE regexp_replace(trim(income), '\\.$', '') = '>50K') AS high_count,
       count(*) FILTER (WHERE income IS NULL
                        OR regexp_replace(trim(income), '\\.$', '') NOT IN ('<=50K', '>50K'))
         AS other_count
FROM census_records GROUP BY 1 ORDER BY 1
"""


def census_age_over_40_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of records of people older than forty."""
    return records(spark, data_dir).where(F.col("age") > AGE_BOUND).agg(
        F.count(F.lit(1)).alias("record_count")
    )


CENSUS_AGE_OVER_40_COUNT_SQL = "SELECT count(*) AS record_count FROM census_records WHERE age > 40"


def drop_rare_categories(df: DataFrame, column: str, min_count: int) -> DataFrame:
    """Rows whose trimmed ``column`` value occurs at least ``min_count`` times;
    rows with NULL are kept. The counts are one small aggregate joined back."""
    key = stripped(F.col(column))
    rare = (
        df.where(F.col(column).isNotNull())
        .groupBy(key.alias("_key"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") < min_count)
        .select("_key")
    )
    return df.join(rare, key == F.col("_key"), "left_anti")


def census_drop_rare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose native country occurs at least ten times (NULL kept)."""
    return drop_rare_categories(records(spark, data_dir), "native_country", MIN_COUNTRY_COUNT)


CENSUS_DROP_RARE_COUNTRIES_SQL = """
SELECT * FROM census_records
WHERE native_country IS NULL
   OR trim(native_country) IN (SELECT trim(native_country) FROM census_records
                               WHERE native_country IS NOT NULL
                               GROUP BY 1 HAVING count(*) >= 10)
"""


def census_age_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's age and its square as a double."""
    return records(spark, data_dir).select(
        "record_id", "age", F.pow(F.col("age"), F.lit(2)).alias("age_square")
    )


CENSUS_AGE_SQUARE_SQL = "SELECT record_id, age, pow(age, 2) AS age_square FROM census_records"


def _index(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    long = encode.long_categories(raw, "record_id", TEXT_FEATURES)
    return long, encode.category_index(long)


def census_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category of every text feature with its count and frequency index."""
    _, index = _index(records(spark, data_dir))
    return index.select("column_name", "category", "value_count", "category_index")


_INDEX_CTES = """
long AS (
  UNPIVOT (SELECT record_id, trim(workclass) AS workclass, trim(education) AS education,
                  trim(marital_status) AS marital_status, trim(occupation) AS occupation,
                  trim(relationship) AS relationship, trim(race) AS race, trim(gender) AS gender,
                  trim(native_country) AS native_country FROM census_records)
  ON workclass, education, marital_status, occupation, relationship, race, gender, native_country
  INTO NAME column_name VALUE category
), counts AS (
  SELECT column_name, category, count(*) AS value_count FROM long GROUP BY 1, 2
), idx AS (
  SELECT column_name, category, value_count,
         CAST(row_number() OVER (PARTITION BY column_name
                                 ORDER BY value_count DESC, category) - 1 AS DOUBLE)
           AS category_index,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM counts
)"""

CENSUS_CATEGORY_INDEX_SQL = (
    "WITH " + _INDEX_CTES + "\nSELECT column_name, category, value_count, category_index FROM idx\n"
)


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's drop-last indicator vector for every text feature."""
    long, index = _index(records(spark, data_dir))
    return encode.one_hot_long(long, index).select(
        "record_id", "column_name", "category_index", "indicator"
    )


_ONE_HOT_CTES = _INDEX_CTES + """,
cols AS (
  SELECT * FROM (VALUES ('workclass', 0), ('education', 1), ('marital_status', 2),
                        ('occupation', 3), ('relationship', 4), ('race', 5), ('gender', 6),
                        ('native_country', 7)) t(column_name, column_order)
), widths AS (SELECT column_name, max(k) AS k FROM idx GROUP BY 1),
ids AS (SELECT record_id FROM census_records),
cells AS (
  SELECT i.record_id, c.column_name, c.column_order, l.category
  FROM ids i CROSS JOIN cols c
  LEFT JOIN (SELECT * FROM long WHERE category IS NOT NULL) l
    ON l.record_id = i.record_id AND l.column_name = c.column_name
), coded AS (
  SELECT e.record_id, e.column_name, e.column_order, x.category_index,
         coalesce(w.k, 0) AS k,
         CASE WHEN x.category_index IS NOT NULL THEN
           list_transform(range(coalesce(w.k, 0) - 1),
                          lambda j: CASE WHEN j = x.category_index THEN 1.0 ELSE 0.0 END)
         END AS indicator
  FROM cells e
  LEFT JOIN idx x ON x.column_name = e.column_name AND x.category = e.category
  LEFT JOIN widths w ON w.column_name = e.column_name
)"""

CENSUS_ONE_HOT_SQL = (
    "WITH " + _ONE_HOT_CTES + "\nSELECT record_id, column_name, category_index, indicator FROM coded\n"
)


def feature_vectors(raw: DataFrame) -> DataFrame:
    """Records with a usable label and all continuous values, as a 0/1 label and
    one dense vector: the drop-last indicators of the text features in order (a
    NULL value gives zeros), then the continuous values. Indexes come from the
    whole table.

    Each text column is joined with its own slice of the category index, which
    has one row per category; adaptive execution broadcasts it when its runtime
    size allows, so the records themselves are not shuffled. The eight widths
    are an eight-row aggregate read on the driver. The index is written once
    (it has one row per category) so the slices do not recompute it.
    """
    _, index = _index(raw)
    index = materialize(index.select("column_name", "category", "category_index", "k"), "category-index")
    widths = {r.column_name: int(r.k) for r in index.groupBy("column_name").agg(F.max("k").alias("k")).collect()}
    income = normalized_income()
    usable = raw.where(income.isin(LOW_INCOME, HIGH_INCOME))
    for c in CONTINUOUS_FEATURES:
        usable = usable.where(F.col(c).isNotNull())
    coded = usable.select(
        "record_id",
        F.when(income == HIGH_INCOME, 1.0).otherwise(0.0).alias("label"),
        *[stripped(F.col(c)).alias(f"_v_{c}") for c in TEXT_FEATURES],
        *CONTINUOUS_FEATURES,
    )
    parts = []
    for c in TEXT_FEATURES:
        slice_c = index.where(F.col("column_name") == c).select(
            F.col("category").alias(f"_v_{c}"), F.col("category_index").alias(f"_i_{c}")
        )
        coded = coded.join(slice_c, f"_v_{c}", "left")
        width = max(widths.get(c, 0) - 1, 0)
        parts.append(
            F.coalesce(encode.indicator(F.col(f"_i_{c}"), F.lit(width)), F.array_repeat(F.lit(0.0), width))
        )
    parts.append(F.array(*[F.col(c).cast("double") for c in CONTINUOUS_FEATURES]))
    return coded.select("record_id", "label", F.concat(*parts).alias("features"))


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A binary income label and one dense feature vector per usable record."""
    return feature_vectors(records(spark, data_dir))


CENSUS_FEATURE_VECTORS_SQL = "WITH " + _ONE_HOT_CTES + """,
parts AS (
  SELECT record_id,
         flatten(list(coalesce(indicator, list_transform(range(k - 1), lambda j: 0.0))
                      ORDER BY column_order)) AS onehot
  FROM coded GROUP BY 1
)
SELECT r.record_id,
       CASE WHEN regexp_replace(trim(r.income), '\\.$', '') = '>50K' THEN 1.0 ELSE 0.0 END AS label,
       list_concat(p.onehot, [CAST(r.age AS DOUBLE), CAST(r.fnlwgt AS DOUBLE),
                              CAST(r.capital_gain AS DOUBLE), CAST(r.educational_num AS DOUBLE),
                              CAST(r.capital_loss AS DOUBLE), CAST(r.hours_per_week AS DOUBLE)])
         AS features
FROM census_records r JOIN parts p USING (record_id)
WHERE regexp_replace(trim(r.income), '\\.$', '') IN ('<=50K', '>50K')
  AND r.age IS NOT NULL AND r.fnlwgt IS NOT NULL AND r.capital_gain IS NOT NULL
  AND r.educational_num IS NOT NULL AND r.capital_loss IS NOT NULL
  AND r.hours_per_week IS NOT NULL
"""


def census_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record in 'train' (about 80%) or 'test', from the seed and record_id."""
    return encode.hash_split(records(spark, data_dir).select("record_id"), "record_id", seed=SPLIT_SEED)


CENSUS_TRAIN_TEST_SPLIT_SQL = """
SELECT record_id,
       CASE WHEN CAST(('0x' || substr(md5('1234:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM census_records
"""


def census_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of each numeric column used as a high-income score."""
    raw = records(spark, data_dir)
    income = normalized_income()
    labelled = raw.where(income.isin(LOW_INCOME, HIGH_INCOME)).select(
        F.when(income == HIGH_INCOME, 1).otherwise(0).alias("label"), *NUMERIC_COLUMNS
    )
    long = labelled.unpivot("label", NUMERIC_COLUMNS, "column_name", "score")
    return area_under_roc_integral(long, ["column_name"], "score", "label")


CENSUS_FEATURE_AUC_SQL = """
WITH labelled AS (
  SELECT CASE WHEN regexp_replace(trim(income), '\\.$', '') = '>50K' THEN 1 ELSE 0 END AS label, *
  FROM census_records WHERE regexp_replace(trim(income), '\\.$', '') IN ('<=50K', '>50K')
), long AS (
  UNPIVOT (SELECT label, age, fnlwgt, educational_num, capital_gain, capital_loss, hours_per_week
           FROM labelled)
  ON age, fnlwgt, educational_num, capital_gain, capital_loss, hours_per_week
  INTO NAME column_name VALUE score
), per_score AS (
  SELECT column_name, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM long WHERE score IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY column_name ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM per_score
)
SELECT column_name, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS area_under_roc
FROM ranked GROUP BY 1
"""


def load_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Census records from CSV files: every column is read as text, the id becomes an
    integer and the numeric columns single-precision numbers, NULL where the text is no
    number; all other text stays as it is. Adds the work class's index and its full-width
    indicator."""
    text = delimited.read_text_columns(spark, path)
    typed = delimited.cast_columns(delimited.cast_columns(text, ["record_id"], "bigint"), NUMERIC_COLUMNS, "float")
    return typed.join(encode.full_width_indicator(typed, "record_id", "workclass"), "record_id")


def census_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census records written as CSV files and loaded from them."""
    folder = scratch_dir(spark, "census-csv")
    delimited.write_csv(records(spark, data_dir), f"{folder}/records")
    delimited.write_inferred_types(spark, f"{folder}/records", f"{folder}/types")
    return load_census_csv(spark, f"{folder}/records")


CENSUS_CSV_LOAD_SQL = "WITH " + _INDEX_CTES + """
SELECT r.record_id, CAST(r.age AS FLOAT) AS age, r.workclass, CAST(r.fnlwgt AS FLOAT) AS fnlwgt, r.education,
       CAST(r.educational_num AS FLOAT) AS educational_num, r.marital_status, r.occupation, r.relationship, r.race,
       r.gender, CAST(r.capital_gain AS FLOAT) AS capital_gain, CAST(r.capital_loss AS FLOAT) AS capital_loss,
       CAST(r.hours_per_week AS FLOAT) AS hours_per_week, r.native_country, r.income,
       i.category_index AS workclass_index,
       CASE WHEN i.category_index IS NOT NULL THEN
         list_transform(range(i.k), lambda j: CASE WHEN j = i.category_index THEN 1.0 ELSE 0.0 END)
       END AS workclass_vector
FROM census_records r
LEFT JOIN idx i ON i.column_name = 'workclass' AND i.category = trim(r.workclass)
"""


def repeated_people(raw: DataFrame) -> DataFrame:
    """Each person with several records: the records, and how many of them the split puts
    on either side. Records are one person's when all other columns are equal, text
    without outer white space; a person whose records lie on both sides leaks from
    training into test."""
    text = [c for c, kind in raw.dtypes if kind == "string" and c != "income"]
    words = [stripped(c).alias(c) for c in text]
    same = [c for c in raw.columns if c != "record_id"]
    known = encode.hash_split(raw.select("record_id", *words, normalized_income().alias("income"), *NUMERIC_COLUMNS), "record_id", seed=SPLIT_SEED)
    people = known.groupBy(*same).agg(
        F.min("record_id").alias("first_record_id"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("split") == "train").alias("train_copies"),
        F.count_if(F.col("split") == "test").alias("test_copies"),
    )
    return people.where("copies > 1").select(
        "first_record_id", "record_ids", "copies", "train_copies", "test_copies",
        ((F.col("train_copies") > 0) & (F.col("test_copies") > 0)).alias("leaks"),
    )


def census_repeated_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People recorded more than once, and whether their copies leak into the test set."""
    return repeated_people(records(spark, data_dir))


CENSUS_REPEATED_PEOPLE_SQL = """
WITH r AS (
  SELECT record_id, age, fnlwgt, educational_num, capital_gain, capital_loss, hours_per_week,
         trim(workclass) AS w, trim(education) AS e, trim(marital_status) AS m, trim(occupation) AS o,
         trim(relationship) AS l, trim(race) AS c, trim(gender) AS g, trim(native_country) AS n,
         regexp_replace(trim(income), '\\.$', '') AS i,
         CAST('0x' || substr(md5('1234:' || record_id), 1, 8) AS BIGINT) / 4294967296.0 < 0.8 AS train
  FROM census_records
), people AS (
  SELECT min(record_id) AS first_record_id, list_sort(list(record_id)) AS record_ids, count(*) AS copies,
         count(*) FILTER (train) AS train_copies, count(*) FILTER (NOT train) AS test_copies
  FROM r GROUP BY age, fnlwgt, educational_num, capital_gain, capital_loss, hours_per_week, w, e, m, o, l, c, g, n, i
)
SELECT *, train_copies > 0 AND test_copies > 0 AS leaks FROM people WHERE copies > 1
"""
