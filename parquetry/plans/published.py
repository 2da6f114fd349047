"""Jobs over a published dataset of converted records read back with their ``year``.

Each job takes a session and the folder holding the tables; ``year`` (optional)
restricts it to one year's rows, a filter that reaches the Parquet scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parquetry import schema as S
from parquetry.operators import graph as G
from parquetry.operators import profile as Pf
from parquetry.operators import records as R
from parquetry.operators import sketches as Sk
from parquetry.operators.people import resolve_people
from parquetry.operators.search import search
from parquetry.sources.datasets import for_year
from parquetry.sources.tables import table

PUBLISHED = "published_applications"
LOG = logging.getLogger("parquetry")


def _published(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    return for_year(table(spark, tables_dir, PUBLISHED), year)


def read_published_year(spark: SparkSession, tables_dir: str, year: int = S.DEFAULT_YEAR) -> DataFrame:
    """Every row of one year, all columns unchanged; an empty year is reported."""
    rows = _published(spark, tables_dir, year)
    if rows.isEmpty():
        LOG.warning("no published rows for year %s", year)
    return rows


def dataset_shape(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Exact row count and column count."""
    return Pf.shape(_published(spark, tables_dir, year))


def column_profile(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Per column: position, type and non-null count."""
    return Pf.column_profile(_published(spark, tables_dir, year))


def column_profile_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and record column: non-null values and rows of the year."""
    return Pf.column_profile_by(_published(spark, tables_dir), "year", S.RECORD_FIELDS)


def decision_counts(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Rows per non-null decision value, compared exactly; empty, and reported, without a decision column."""
    df = _published(spark, tables_dir, year)
    if "decision" not in df.columns:
        LOG.warning("dataset has no 'decision' column")
        return spark.createDataFrame([], "decision string, n bigint")
    return Pf.value_counts(df, "decision")


def decision_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct applications per year and decision."""
    return R.decision_counts_by(_published(spark, tables_dir), ["year"])


def key_counts(spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY) -> DataFrame:
    """Rows per non-null id value."""
    return Pf.value_counts(_published(spark, tables_dir, year), id_column)


def duplicate_keys(spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY) -> DataFrame:
    """Ids held by two or more rows, with their counts."""
    return Pf.duplicate_keys(_published(spark, tables_dir, year), id_column)


def duplicate_summary(spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY) -> DataFrame:
    """How many ids repeat and how many rows they cover."""
    return Pf.duplicate_summary(_published(spark, tables_dir, year), id_column)


def first_duplicate_keys(
    spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY, n: int = 10
) -> DataFrame:
    """The smallest repeated ids in ascending order, with rank and count."""
    return Pf.first_duplicate_keys(_published(spark, tables_dir, year), id_column, n)


def duplicate_samples(spark: SparkSession, tables_dir: str, year=None, id_column: str = S.KEY) -> DataFrame:
    """Two whole rows for each of the five smallest repeated ids."""
    df = _published(spark, tables_dir, year)
    return Pf.duplicate_samples(df, id_column).select(*df.columns)


def preview_rows(spark: SparkSession, tables_dir: str, year=None, n: int = 5, order_by=None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` in ``order_by`` order, for a quick look."""
    return Pf.preview(_published(spark, tables_dir, year), n, order_by)


def key_lookup(spark: SparkSession, tables_dir: str, value: str | None = None) -> DataFrame:
    """All rows whose key equals ``value``; without a value, the most frequent key is looked up."""
    df = table(spark, tables_dir, PUBLISHED)
    if value is None:
        top = Pf.value_counts(df, S.KEY).orderBy(F.col("n").desc(), F.col(S.KEY)).limit(1).collect()
        if not top:
            return df.limit(0)
        value = top[0][S.KEY]
    return df.where(F.col(S.KEY) == F.lit(value))


def fill_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with missing record values replaced by empty ones."""
    return R.fill_missing(_published(spark, tables_dir))


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per key, the earliest published version; null-key rows all stay."""
    return R.earliest_versions(_published(spark, tables_dir))


def exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written more than once with identical content, with their number of copies."""
    return Pf.exact_duplicate_rows(_published(spark, tables_dir))


def blank_value_profile(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Per record column: nulls, empty values and white-space-only strings."""
    return Pf.blank_value_profile(_published(spark, tables_dir, year), S.RECORD_FIELDS)


def text_length_profile(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Per text column: present values, maximum and mean length."""
    return Pf.text_length_profile(_published(spark, tables_dir, year), S.TEXT_FIELDS)


def date_format_check(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Per text date column: valid dates, empty, null and invalid values."""
    return Pf.date_format_check(_published(spark, tables_dir, year), S.DATE_FIELDS)


def cpc_label_counts(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Per classification code: rows holding it, rows with it as main label, distinct applications."""
    return R.cpc_label_counts(_published(spark, tables_dir, year))


def cpc_section_decisions(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Accepted and rejected rows per CPC section, with the acceptance rate."""
    return R.cpc_section_decisions(_published(spark, tables_dir, year))


def flatten_inventors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inventor with its application, year and position."""
    return R.flatten_inventors(_published(spark, tables_dir))


def inventor_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventors and applications per inventor country."""
    return R.inventor_country_counts(R.flatten_inventors(_published(spark, tables_dir)))


def examiner_workload(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Rows, distinct applications and decisions per examiner."""
    return R.examiner_workload(_published(spark, tables_dir, year))


def examiner_acceptance_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected rows per examiner and year, to follow how decisions change over time."""
    return R.examiner_acceptance_by_year(_published(spark, tables_dir))


def approx_distinct_keys(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """An estimate of distinct keys, and the exact row count."""
    return Sk.approx_distinct(_published(spark, tables_dir, year))


def approx_frequent_keys(spark: SparkSession, tables_dir: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Keys holding at least ``support`` of the keyed rows, with counts within ``error`` of the rows."""
    return Sk.frequent_keys(_published(spark, tables_dir), S.KEY, support, error)


def approx_description_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper quantiles of description length, without a full sort."""
    return Sk.length_quantiles(_published(spark, tables_dir), "full_description")


def linked_application_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of application numbers linked, transitively, by a shared publication or patent number."""
    df = _published(spark, tables_dir).where(F.col(S.KEY).isNotNull())
    pairs = G.key_value_pairs(df, S.KEY, ["publication_number", "patent_number"])
    return G.connected_groups(df.select(S.KEY), pairs, S.KEY)


def search_applications(spark: SparkSession, tables_dir: str, query: str = "phi tol vor", k: int = 20) -> DataFrame:
    """The ``k`` applications whose title, abstract and description best match some search words."""
    return search(_published(spark, tables_dir), query, k)


def resolve_inventors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which inventor entries name the same person, so that people can be counted and followed."""
    return resolve_people(_published(spark, tables_dir))


def cpc_subclass_pairs(spark: SparkSession, tables_dir: str, year=None) -> DataFrame:
    """Technology areas that occur together in applications, and how much more often than by chance."""
    return R.cpc_subclass_pairs(_published(spark, tables_dir, year))


def time_to_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long applications took from filing to grant or abandonment."""
    return R.time_to_decision(_published(spark, tables_dir))


# Reference SQL (DuckDB) over the table ``published_applications``, one per job above
# whose answer SQL states exactly; tests compare each job with it.
_COLS = ", ".join(S.RECORD_FIELDS)

DATASET_SHAPE_SQL = """
SELECT count(*)::BIGINT AS n_rows, 25::INTEGER AS n_columns FROM published_applications
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1}::INTEGER AS ordinal, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS dtype, "
    f"count({f.name})::BIGINT AS non_null FROM published_applications"
    for i, f in enumerate([*S.RECORD_SCHEMA.fields, T.StructField("year", T.IntegerType())])
)

COLUMN_PROFILE_BY_YEAR_SQL = "\nUNION ALL\n".join(
    f"SELECT year, '{c}' AS \"column\", count({c})::BIGINT AS non_null, count(*)::BIGINT AS n_rows "
    f"FROM published_applications GROUP BY year"
    for c in S.RECORD_FIELDS
)

DECISION_COUNTS_SQL = """
SELECT decision, count(*)::BIGINT AS n FROM published_applications
WHERE decision IS NOT NULL GROUP BY decision
"""

DECISION_COUNTS_BY_YEAR_SQL = """
SELECT year, decision, count(*)::BIGINT AS n_rows, count(DISTINCT application_number)::BIGINT AS n_applications
FROM published_applications WHERE decision IS NOT NULL GROUP BY year, decision
"""

KEY_COUNTS_SQL = """
SELECT application_number, count(*)::BIGINT AS n FROM published_applications
WHERE application_number IS NOT NULL GROUP BY application_number
"""

DUPLICATE_KEYS_SQL = """
SELECT application_number, count(*)::BIGINT AS n FROM published_applications
WHERE application_number IS NOT NULL GROUP BY application_number HAVING count(*) > 1
"""

DUPLICATE_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS duplicate_keys, coalesce(sum(n), 0)::BIGINT AS duplicate_rows
FROM (SELECT count(*) AS n FROM published_applications WHERE application_number IS NOT NULL
      GROUP BY application_number HAVING count(*) > 1)
"""

FIRST_DUPLICATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY application_number)::INTEGER AS rank, application_number, n
FROM (SELECT application_number, count(*)::BIGINT AS n FROM published_applications
      WHERE application_number IS NOT NULL GROUP BY application_number HAVING count(*) > 1
      ORDER BY application_number LIMIT 10)
"""

READ_PUBLISHED_YEAR_SQL = "SELECT * FROM published_applications WHERE year = 2018"

KEY_LOOKUP_SQL = """
WITH top AS (
  SELECT application_number FROM published_applications WHERE application_number IS NOT NULL
  GROUP BY application_number ORDER BY count(*) DESC, application_number LIMIT 1)
SELECT p.* FROM published_applications p JOIN top ON p.application_number = top.application_number
"""

_EMPTY_INVENTOR = "{" + ", ".join(f"'{n}': ''" for n in S.INVENTOR_FIELDS) + "}"
_FILLED_INVENTOR = "{" + ", ".join(f"'{n}': coalesce(x.{n}, '')" for n in S.INVENTOR_FIELDS) + "}"
FILL_MISSING_VALUES_SQL = "SELECT " + ", ".join(
    [
        f"coalesce({c}, []::VARCHAR[]) AS {c}" if c in S.STRING_LIST_FIELDS
        else (
            f"coalesce(list_transform({c}, lambda x: CASE WHEN x IS NULL THEN {_EMPTY_INVENTOR} ELSE {_FILLED_INVENTOR} END), []) AS {c}"
            if c == S.INVENTOR_LIST_FIELD else f"coalesce({c}, '') AS {c}"
        )
        for c in S.RECORD_FIELDS
    ]
    + ["year"]
) + " FROM published_applications"

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_COLS}, year, count(*)::BIGINT AS copies FROM published_applications
GROUP BY ALL HAVING count(*) > 1
"""

# Unicode white space, as the White_Space property lists it.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

BLANK_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    (
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
        f"count(*) FILTER (WHERE {c} = '')::BIGINT AS n_empty, "
        f"count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, '{_WS}+'))::BIGINT AS n_blank, "
        f"count(*)::BIGINT AS n_rows FROM published_applications"
    )
    if c in S.STRING_FIELDS
    else (
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
        f"count(*) FILTER (WHERE len({c}) = 0)::BIGINT AS n_empty, 0::BIGINT AS n_blank, "
        f"count(*)::BIGINT AS n_rows FROM published_applications"
    )
    for c in S.RECORD_FIELDS
)

TEXT_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count({c})::BIGINT AS n_present, max(length({c}))::BIGINT AS max_chars, "
    f"avg(length({c}))::DOUBLE AS avg_chars FROM published_applications"
    for c in S.TEXT_FIELDS
)

DATE_FORMAT_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", "
    f"count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{8}}') AND strftime(try_strptime({c}, '%Y%m%d'), '%Y%m%d') = {c})::BIGINT AS n_valid, "
    f"count(*) FILTER (WHERE {c} = '')::BIGINT AS n_empty, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    f"count(*) FILTER (WHERE {c} <> '' AND NOT coalesce(regexp_full_match({c}, '[0-9]{{8}}') AND strftime(try_strptime({c}, '%Y%m%d'), '%Y%m%d') = {c}, false))::BIGINT AS n_invalid "
    f"FROM published_applications"
    for c in S.DATE_FIELDS
)

CPC_LABEL_COUNTS_SQL = """
SELECT label, count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM published_applications p WHERE p.main_cpc_label = label)::BIGINT AS n_main,
       count(DISTINCT application_number)::BIGINT AS n_applications
FROM (SELECT application_number, unnest(list_distinct(cpc_labels)) AS label FROM published_applications)
WHERE label IS NOT NULL GROUP BY label
"""

CPC_SECTION_DECISIONS_SQL = """
SELECT substr(main_cpc_label, 1, 1) AS section,
       count(*) FILTER (WHERE decision = 'ACCEPTED')::BIGINT AS accepted,
       count(*) FILTER (WHERE decision = 'REJECTED')::BIGINT AS rejected,
       (count(*) FILTER (WHERE decision = 'ACCEPTED'))::DOUBLE / count(*) AS acceptance_rate
FROM published_applications
WHERE decision IN ('ACCEPTED', 'REJECTED') AND main_cpc_label IS NOT NULL AND main_cpc_label <> ''
GROUP BY section
"""

FLATTEN_INVENTORS_SQL = """
SELECT application_number, year, position::INTEGER AS position,
       inv.inventor_city, inv.inventor_country, inv.inventor_name_first, inv.inventor_name_last, inv.inventor_state
FROM (SELECT application_number, year, generate_subscripts(inventor_list, 1) AS position,
             unnest(inventor_list) AS inv FROM published_applications)
WHERE inv IS NOT NULL
"""

INVENTOR_COUNTRY_COUNTS_SQL = f"""
SELECT inventor_country, count(*)::BIGINT AS n_inventors, count(DISTINCT application_number)::BIGINT AS n_applications
FROM ({FLATTEN_INVENTORS_SQL}) GROUP BY inventor_country
"""

EXAMINER_WORKLOAD_SQL = """
SELECT examiner_id, count(*)::BIGINT AS n_rows, count(DISTINCT application_number)::BIGINT AS n_applications,
       count(*) FILTER (WHERE decision = 'ACCEPTED')::BIGINT AS accepted,
       count(*) FILTER (WHERE decision = 'REJECTED')::BIGINT AS rejected
FROM published_applications WHERE examiner_id IS NOT NULL AND examiner_id <> '' GROUP BY examiner_id
"""

EXAMINER_ACCEPTANCE_BY_YEAR_SQL = """
SELECT examiner_id, year,
       count(*) FILTER (WHERE decision = 'ACCEPTED')::BIGINT AS accepted,
       count(*) FILTER (WHERE decision = 'REJECTED')::BIGINT AS rejected,
       (count(*) FILTER (WHERE decision = 'ACCEPTED'))::DOUBLE / count(*) AS acceptance_rate
FROM published_applications
WHERE examiner_id IS NOT NULL AND examiner_id <> '' AND decision IN ('ACCEPTED', 'REJECTED')
GROUP BY examiner_id, year
"""

CPC_SUBCLASS_PAIRS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS r, application_number AS k, cpc_labels FROM published_applications
                  WHERE application_number IS NOT NULL),
labels AS (SELECT r, k, unnest(cpc_labels) AS label FROM numbered),
sub AS (SELECT DISTINCT r, k, substr(label, 1, 4) AS s FROM labels WHERE length(label) >= 4),
each AS (SELECT s, count(DISTINCT k) AS n FROM sub GROUP BY s),
both_ AS (SELECT a.s AS subclass_a, b.s AS subclass_b, count(DISTINCT a.k) AS n_both
          FROM sub a JOIN sub b ON a.r = b.r AND a.s < b.s GROUP BY 1, 2)
SELECT subclass_a, subclass_b, n_both, x.n AS n_a, y.n AS n_b,
       n_both * (SELECT count(DISTINCT k) FROM sub) / (x.n::DOUBLE * y.n) AS lift
FROM both_ JOIN each x ON x.s = subclass_a JOIN each y ON y.s = subclass_b
"""

TIME_TO_DECISION_SQL = r"""
WITH dates AS (
  SELECT application_number AS k, decision,
         CASE WHEN regexp_full_match(filing_date, '[0-9]{8}') THEN try_strptime(filing_date, '%Y%m%d')::DATE END AS filed,
         CASE WHEN decision = 'ACCEPTED' THEN patent_issue_date ELSE abandon_date END AS ended
  FROM published_applications WHERE application_number IS NOT NULL AND decision IN ('ACCEPTED', 'REJECTED')),
cases AS (
  SELECT DISTINCT k, decision, filed, CASE WHEN regexp_full_match(ended, '[0-9]{8}') THEN try_strptime(ended, '%Y%m%d')::DATE END AS ended
  FROM dates WHERE filed IS NOT NULL)
SELECT year(filed)::INTEGER AS filing_year, decision, count(ended)::BIGINT AS n_closed, (count(*) - count(ended))::BIGINT AS n_open,
       avg(ended - filed)::DOUBLE AS avg_days, median(ended - filed)::DOUBLE AS median_days
FROM cases GROUP BY 1, 2
"""

SEARCH_APPLICATIONS_SQL = r"""
WITH rows_ AS (
  SELECT row_number() OVER () AS r, application_number AS k, list_transform(
    regexp_extract_all(coalesce(title, ''), '[\p{L}\p{Nd}]+') || regexp_extract_all(coalesce(abstract, ''), '[\p{L}\p{Nd}]+')
    || regexp_extract_all(coalesce(full_description, ''), '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS words
  FROM published_applications),
counts AS (
  SELECT k, len(words) AS l, w, len(list_filter(words, lambda x: x = w)) AS f, r
  FROM rows_, (SELECT unnest(['phi', 'tol', 'vor']) AS w)),
stats AS (SELECT count(*) AS rows_, avg(len(words)) AS mean FROM rows_),
rarity AS (SELECT w, ln(1 + (any_value(rows_) - count(*) FILTER (WHERE f > 0) + 0.5) / (count(*) FILTER (WHERE f > 0) + 0.5)) AS idf
           FROM counts, stats GROUP BY w),
scored AS (
  SELECT k, sum(idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))) AS score
  FROM counts JOIN rarity USING (w), stats WHERE k IS NOT NULL GROUP BY k, r HAVING sum(f) > 0),
best AS (SELECT k, max(score) AS score FROM scored GROUP BY k)
SELECT row_number() OVER (ORDER BY score DESC, k)::INTEGER AS rank, k AS application_number, score FROM best ORDER BY rank LIMIT 20
"""
