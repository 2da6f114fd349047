"""Operators over converted records in the fixed layout: classification codes, inventors,
examiners, decisions and the time to them, missing values and versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parquetry import schema as S
from parquetry.operators.dedup import first_per_key
from parquetry.operators.profile import valid_yyyymmdd


def _accepted() -> Column:
    return F.col("decision") == "ACCEPTED"


def _rejected() -> Column:
    return F.col("decision") == "REJECTED"


def decision_counts_by(df: DataFrame, by: Sequence[str], key: str = S.KEY) -> DataFrame:
    """Per group and non-null decision: rows and distinct non-null keys."""
    return (
        df.where(F.col("decision").isNotNull())
        .groupBy(*by, "decision")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(F.col(key)).alias("n_applications"))
    )


def cpc_label_counts(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per classification code in ``cpc_labels``: rows holding it, rows where it is the main label, keys."""
    labels = df.select(
        key, F.explode(F.array_distinct(F.col("cpc_labels"))).alias("label")
    ).where(F.col("label").isNotNull())
    held = labels.groupBy("label").agg(F.count("*").alias("n_rows"), F.count_distinct(F.col(key)).alias("n_applications"))
    # A main label counts also where the row's own list lacks it.
    main = df.groupBy(F.col("main_cpc_label").alias("label")).agg(F.count("*").alias("n_main"))
    return held.join(main, "label", "left").select("label", "n_rows", F.coalesce("n_main", F.lit(0)).alias("n_main"), "n_applications")


def cpc_section_decisions(df: DataFrame) -> DataFrame:
    """Accepted and rejected rows per CPC section (first character of the main label)."""
    rows = df.where((_accepted() | _rejected()) & F.col("main_cpc_label").isNotNull() & (F.col("main_cpc_label") != ""))
    per = rows.groupBy(F.substring("main_cpc_label", 1, 1).alias("section")).agg(
        F.count_if(_accepted()).alias("accepted"), F.count_if(_rejected()).alias("rejected")
    )
    return per.withColumn("acceptance_rate", F.col("accepted") / (F.col("accepted") + F.col("rejected")))


def cpc_subclass_pairs(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per pair of CPC subclasses that one row holds: applications with both and with each, and the lift over chance.

    A subclass is the first four characters of a code; shorter codes have none. Pairs are formed
    within a row only, and an application counts once however many rows repeat it.
    """
    long_enough = F.filter("cpc_labels", lambda x: F.char_length(x) >= 4)
    held = F.array_sort(F.array_distinct(F.transform(long_enough, lambda x: F.substring(x, 1, 4))))
    rows = df.where(F.col(key).isNotNull()).select(key, held.alias("held")).where(F.size("held") > 0).distinct()
    single = rows.select(key, F.explode("held").alias("subclass")).distinct()
    each = single.groupBy("subclass").agg(F.count("*").alias("n"))
    total = rows.agg(F.count_distinct(key)).first()[0]
    later = lambda a, i: F.transform(F.slice("held", i + 2, F.size("held")), lambda b: F.struct(a.alias("subclass_a"), b.alias("subclass_b")))
    pairs = rows.select(key, F.inline(F.flatten(F.transform("held", later)))).distinct()
    both = pairs.groupBy("subclass_a", "subclass_b").agg(F.count("*").alias("n_both"))
    found = both.join(each.select(F.col("subclass").alias("subclass_a"), F.col("n").alias("n_a")), "subclass_a")
    found = found.join(each.select(F.col("subclass").alias("subclass_b"), F.col("n").alias("n_b")), "subclass_b")
    lift = F.col("n_both") * F.lit(total) / (F.col("n_a").cast("double") * F.col("n_b"))
    return found.select("subclass_a", "subclass_b", "n_both", "n_a", "n_b", lift.alias("lift"))


def time_to_decision(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per filing year and decision: closed and open cases, and the exact mean and median of their days.

    A case is a distinct (application, decision, filing date, end date). Closed cases are first
    counted per number of days, so the median is taken over a few thousand counts.
    """
    date = lambda c: F.when(valid_yyyymmdd(F.col(c)), F.try_to_date(c, "yyyyMMdd"))
    end = F.when(_accepted(), date("patent_issue_date")).otherwise(date("abandon_date"))
    cases = df.where(F.col(key).isNotNull() & (_accepted() | _rejected())).select(key, "decision", date("filing_date").alias("filed"), end.alias("ended"))
    group = ["filing_year", "decision"]
    days = cases.where("filed IS NOT NULL").distinct().groupBy(F.year("filed").alias("filing_year"), "decision", F.datediff("ended", "filed").alias("days")).agg(F.count("*").alias("n"))
    upto = Window.partitionBy(*group).orderBy("days")
    closed = days.where("days IS NOT NULL").withColumn("upto", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(Window.partitionBy(*group)))
    # The middle two places are the same one when the number of cases is odd.
    middle = lambda place: F.min(F.when(F.col("upto") >= place, F.col("days")))
    stats = closed.groupBy(*group).agg(
        F.sum("n").alias("n_closed"), (F.sum(F.col("n") * F.col("days")) / F.sum("n")).alias("avg_days"),
        ((middle(F.floor((F.col("total") + 1) / 2)) + middle(F.floor((F.col("total") + 2) / 2))) / 2).alias("median_days"),
    )
    open_ = days.groupBy(*group).agg(F.coalesce(F.sum(F.when(F.col("days").isNull(), F.col("n"))), F.lit(0)).alias("n_open"))
    return open_.join(stats, group, "left").select(*group, F.coalesce("n_closed", F.lit(0)).alias("n_closed"), "n_open", "avg_days", "median_days")


def flatten_inventors(df: DataFrame, carry: Sequence[str] = (S.KEY, "year")) -> DataFrame:
    """One row per non-null inventor: the ``carry`` columns, 1-based position and the five members."""
    flat = df.select(*carry, F.posexplode("inventor_list").alias("pos", "inv")).where(F.col("inv").isNotNull())
    return flat.select(
        *carry, (F.col("pos") + 1).cast("int").alias("position"), *[F.col("inv." + n).alias(n) for n in S.INVENTOR_FIELDS]
    )


def inventor_country_counts(flat: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per inventor country (null and ``""`` included): inventors and distinct keys."""
    return flat.groupBy("inventor_country").agg(
        F.count("*").alias("n_inventors"), F.count_distinct(F.col(key)).alias("n_applications")
    )


def examiner_workload(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Per examiner id (not null or empty): rows, distinct keys, accepted and rejected rows."""
    rows = df.where(F.col("examiner_id").isNotNull() & (F.col("examiner_id") != ""))
    return rows.groupBy("examiner_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.col(key)).alias("n_applications"),
        F.count_if(_accepted()).alias("accepted"),
        F.count_if(_rejected()).alias("rejected"),
    )


def examiner_acceptance_by_year(df: DataFrame) -> DataFrame:
    """Per examiner (not null or empty) and year: accepted and rejected rows and the acceptance rate."""
    rows = df.where(F.col("examiner_id").isNotNull() & (F.col("examiner_id") != "") & (_accepted() | _rejected()))
    per = rows.groupBy("examiner_id", "year").agg(
        F.count_if(_accepted()).alias("accepted"), F.count_if(_rejected()).alias("rejected")
    )
    return per.withColumn("acceptance_rate", F.col("accepted") / (F.col("accepted") + F.col("rejected")))


def _empty_inventor() -> Column:
    return F.struct(*[F.lit("").alias(n) for n in S.INVENTOR_FIELDS])


def fill_missing_expr(name: str) -> Column:
    """Column ``name`` with missing values replaced by empty ones, as the single-file converter writes."""
    c = F.col(name)
    if name in S.STRING_LIST_FIELDS:
        return F.coalesce(c, F.array().cast("array<string>")).alias(name)
    if name == S.INVENTOR_LIST_FIELD:
        filled = F.transform(
            c,
            lambda e: F.when(e.isNull(), _empty_inventor()).otherwise(
                F.struct(*[F.coalesce(e[n], F.lit("")).alias(n) for n in S.INVENTOR_FIELDS])
            ),
        )
        return F.coalesce(filled, F.array().cast(S.RECORD_SCHEMA[name].dataType)).alias(name)
    return F.coalesce(c, F.lit("")).alias(name)


def fill_missing(df: DataFrame) -> DataFrame:
    """Nulls in the record columns become ``""``, empty lists or empty inventors; other columns unchanged."""
    return df.select(*[fill_missing_expr(c) if c in S.RECORD_FIELDS else F.col(c) for c in df.columns])


def earliest_versions(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """One row per non-null key: smallest year, then smallest publication number (nulls last)."""
    return first_per_key(df, key, [F.col("year").asc(), F.col("publication_number").asc_nulls_last()])


def key_hygiene(kept: DataFrame, key: str = S.KEY) -> DataFrame:
    """Kept records whose key is missing, empty, padded with white space or not all ASCII digits."""
    k = F.col(key)
    issue = (
        F.when(k.isNull(), F.lit("missing"))
        .when(k == "", F.lit("empty"))
        .when(F.regexp_replace(k, r"(?U)^\s+|\s+$", "") != k, F.lit("padded"))
        .when(~k.rlike(r"^[0-9]+$"), F.lit("non_digit"))
    )
    return kept.select("path", key, issue.alias("issue")).where(F.col("issue").isNotNull())


def long_text_fields(records: DataFrame, threshold: int = 1_000_000) -> DataFrame:
    """Per record and top-level string field of at least ``threshold`` code points: path, field, n_chars."""
    structs = [F.struct(F.lit(n).alias("field"), F.char_length(n).cast("bigint").alias("n_chars")) for n in S.STRING_FIELDS]
    return records.select("path", F.inline(F.array(*structs))).where(F.col("n_chars") >= threshold)
