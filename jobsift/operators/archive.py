"""Analytics over a posting table (the 13 posting columns).

Every aggregation is a hash aggregate with a partial (map-side) step, so a hot class
code is combined inside each task before the shuffle. Windows only run over rows that
were aggregated first, whose number does not grow with the data.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.functions.text import normalize_title, strip
from jobsift.schema import POSTING_COLUMNS


def _count() -> Column:
    return F.count(F.lit(1))


def dedupe_rows(postings: DataFrame) -> DataFrame:
    """One row per distinct posting (NULL equals NULL) with ``copies``."""
    return postings.groupBy(*POSTING_COLUMNS).agg(_count().alias("copies"))


def class_title_conflicts(postings: DataFrame) -> DataFrame:
    """Class codes with two or more distinct normalised titles."""
    titled = postings.select("classcode", normalize_title("file_name").alias("title")).where(
        F.col("classcode").isNotNull() & F.col("title").isNotNull() & (F.col("title") != "")
    )
    # collect_set drops repeats map-side, so one shuffle of distinct titles per class.
    return (
        titled.groupBy("classcode")
        .agg(F.array_sort(F.collect_set("title")).alias("titles"))
        .withColumn("n_titles", F.size("titles").cast("bigint"))
        .where(F.col("n_titles") >= 2)
    )


def fill_missing_codes(postings: DataFrame) -> DataFrame:
    """``postings`` with NULL class codes filled in, and ``filled`` where that was done.

    A posting gets the non-empty code that most rows with its normalised title carry, the
    least of equals. Only one row per title is joined back.
    """
    titled = postings.withColumn("__title", normalize_title("file_name"))
    codes = (
        titled.where("__title != '' and classcode != ''")
        .groupBy("__title", "classcode")
        .count()
        .groupBy("__title")
        .agg(F.min(F.struct(-F.col("count"), "classcode")).getField("classcode").alias("__code"))
    )
    filled = F.col("classcode").isNull() & F.col("__code").isNotNull()
    return (
        titled.join(codes, "__title", "left")
        .withColumns({"filled": filled, "classcode": F.coalesce("classcode", "__code")})
        .select(*postings.columns, "filled")
    )


def latest_posting_per_class(postings: DataFrame) -> DataFrame:
    """Each class code's latest start_date, its posting count and best salary_end."""
    per_day = (
        postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("classcode", "start_date")
        .agg(_count().alias("postings"), F.max("salary_end").alias("max_salary_end"))
    )
    latest = per_day.groupBy("classcode").agg(
        F.max_by(F.struct("start_date", "postings", "max_salary_end"), "start_date").alias("l")
    )
    return latest.select(
        "classcode",
        F.col("l.start_date").alias("latest_start_date"),
        F.col("l.postings").alias("postings"),
        F.col("l.max_salary_end").alias("max_salary_end"),
    )


def postings_per_month(postings: DataFrame) -> DataFrame:
    return (
        postings.where(F.col("start_date").isNotNull())
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(_count().alias("postings"), F.count("salary_start").alias("with_salary"))
    )


def salary_stats_by_class(postings: DataFrame) -> DataFrame:
    return postings.groupBy("classcode").agg(
        _count().alias("postings"),
        F.count("salary_start").alias("with_salary"),
        F.min("salary_start").alias("min_start"),
        F.max("salary_end").alias("max_end"),
        F.avg("salary_start").alias("avg_start"),
    )


def top_paying_classes(postings: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` class codes with the highest salary_end (top-k, no full sort)."""
    best = (
        postings.where(F.col("classcode").isNotNull() & F.col("salary_end").isNotNull())
        .groupBy("classcode")
        .agg(F.max("salary_end").alias("max_salary_end"))
    )
    top = best.orderBy(F.col("max_salary_end").desc(), F.col("classcode").asc()).limit(n)
    # At most n rows reach this window.
    w = Window.orderBy(F.col("max_salary_end").desc(), F.col("classcode").asc())
    return top.select(F.row_number().over(w).alias("rank"), "classcode", "max_salary_end")


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def salary_percentiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles and quartiles of salary_start (Greenwald-Khanna sketch)."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = postings.where(F.col("salary_start").isNotNull()).agg(
        F.percentile_approx("salary_start", qs, accuracy).alias("v"), _count().alias("n")
    )
    return agg.where(F.col("n") > 0).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value")))
    )


def distinct_classes_by_year(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per opening year: exact posting count and a HyperLogLog++ estimate of class codes."""
    return (
        postings.where(F.col("start_date").isNotNull())
        .groupBy(F.year("start_date").alias("year"))
        .agg(
            _count().alias("postings"),
            F.approx_count_distinct("classcode", rsd).cast("double").alias("classes"),
        )
    )


def application_channel_share(postings: DataFrame) -> DataFrame:
    loc = F.col("application_location")
    online = F.sum(F.when(loc == "Online", 1).otherwise(0)).cast("bigint")
    mail = F.sum(F.when(loc == "Mail or In Person", 1).otherwise(0)).cast("bigint")
    counts = postings.groupBy(F.year("start_date").alias("year")).agg(
        online.alias("online"), mail.alias("mail"), _count().alias("__n")
    )
    both = F.col("online") + F.col("mail")
    return counts.select(
        "year",
        "online",
        "mail",
        (F.col("__n") - both).alias("other"),
        F.when(both > 0, F.col("online") / both).alias("share_online"),
    )


def selection_method_counts(postings: DataFrame) -> DataFrame:
    """Per selection label: rows mentioning it and total mentions."""
    sel = F.col("selection")
    labels = F.filter(
        F.split(F.expr("substring(selection, 2, length(selection) - 2)"), ", ", -1),
        lambda x: x != "",
    )
    rows = postings.where(sel.startswith("[") & sel.endswith("]") & (F.length(sel) >= 2)).select(
        labels.alias("labels")
    )
    per_row = rows.select(
        F.explode(
            F.transform(
                F.array_distinct("labels"),
                lambda l: F.struct(
                    l.alias("label"),
                    F.size(F.filter("labels", lambda x: x == l)).alias("n"),
                ),
            )
        ).alias("e")
    )
    return per_row.groupBy(F.col("e.label").alias("label")).agg(
        _count().alias("postings"), F.sum("e.n").cast("bigint").alias("mentions")
    )


def experience_vocabulary(postings: DataFrame) -> DataFrame:
    return postings.groupBy("experience_length").agg(_count().alias("postings"))


def repost_intervals(postings: DataFrame) -> DataFrame:
    """Gap in days between consecutive distinct opening dates of each class code.

    Rows are first reduced to distinct (classcode, start_date) pairs, so each class's
    window holds at most one row per calendar day however hot the class is.
    """
    pairs = (
        postings.where(F.col("classcode").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("classcode", "start_date")
        .agg(_count().alias("postings"))
    )
    w = Window.partitionBy("classcode").orderBy("start_date")
    prev = F.lag("start_date").over(w)
    return pairs.select(
        "classcode",
        "start_date",
        "postings",
        prev.alias("previous_start_date"),
        F.datediff("start_date", prev).alias("gap_days"),
    )


def monthly_salary_moving_average(postings: DataFrame) -> DataFrame:
    """Mean salary_start per month and its mean over this and the two previous months."""
    monthly = (
        postings.where(F.col("start_date").isNotNull() & F.col("salary_start").isNotNull())
        .groupBy(F.trunc("start_date", "month").alias("month"))
        .agg(F.avg("salary_start").alias("avg_start"))
    )
    idx = F.year("month") * 12 + F.month("month")
    # One row per calendar month: the window's single partition stays small.
    w = Window.orderBy(idx).rangeBetween(-2, 0)
    return monthly.select("month", "avg_start", F.avg("avg_start").over(w).alias("moving_avg_3"))


def open_on(postings: DataFrame, day: date) -> DataFrame:
    """Postings with start_date <= day <= end_date (both present)."""
    d = F.lit(day)
    return postings.where((F.col("start_date") <= d) & (F.col("end_date") >= d))


def validation_counts(postings: DataFrame) -> DataFrame:
    """Violations of five consistency rules, one row per rule, with the total row count."""
    s0, s1 = F.col("salary_start"), F.col("salary_end")
    d0, d1 = F.col("start_date"), F.col("end_date")
    cc, title = F.col("classcode"), F.col("file_name")
    rules = {
        "salary_order": s0.isNotNull() & s1.isNotNull() & (s1 < s0),
        "salary_half": s0.isNull() != s1.isNull(),
        "date_order": d0.isNotNull() & d1.isNotNull() & (d1 < d0),
        "classcode_form": cc.isNotNull() & ~cc.rlike(r"^[0-9]+\z"),
        "missing_title": title.isNull() | (strip(title) == ""),
    }
    agg = postings.agg(
        _count().alias("rows"),
        *[F.sum(F.when(c, 1).otherwise(0)).cast("bigint").alias(k) for k, c in rules.items()],
    )
    stack = F.expr(
        "stack({n}, {items}) as (rule, violations)".format(
            n=len(rules), items=", ".join(f"'{k}', coalesce({k}, 0L)" for k in rules)
        )
    )
    return agg.select(stack, "rows")


def requirement_terms(postings: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` most frequent ASCII words of the req sections, lower-cased."""
    words = postings.where(F.col("req").isNotNull()).select(
        F.explode(
            F.transform(
                F.regexp_extract_all("req", F.lit("[A-Za-z]+"), F.lit(0)), lambda w: F.lower(w)
            )
        ).alias("word")
    )
    counts = words.groupBy("word").agg(_count().alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "occurrences")


def fill_missing_pay(postings: DataFrame) -> DataFrame:
    """``postings`` with the pay in force where both salaries are NULL, and ``pay_date``.

    In force is the pay of the class's latest posting that opened on the same day or before and
    states two finite salaries in order; of several on that day the highest. ``pay_date`` is that
    posting's opening date, NULL where nothing was filled in. Pay that was filled in is no source.
    """
    low, high, keys = F.col("salary_start"), F.col("salary_end"), ["classcode", "start_date"]
    known = (F.col("classcode") != "") & F.col("start_date").isNotNull()
    missing = F.coalesce(known & low.isNull() & high.isNull(), F.lit(False))
    # NaN and Infinity are greater than every other number.
    paying = known & (low <= high) & (high < float("inf")) & (low > float("-inf"))
    pay = F.struct("salary_start", "salary_end")
    stated = postings.where(paying).groupBy(*keys).agg(F.max(pay).alias("pay"))
    asked = postings.where(missing).select(*keys, F.lit(None).cast(stated.schema["pay"].dataType).alias("pay"))
    # One row per class and day is sorted, however many postings a class has.
    days = stated.unionByName(asked.distinct()).groupBy(*keys).agg(F.max("pay").alias("pay"))
    so_far = Window.partitionBy("classcode").orderBy("start_date")
    source = F.when(F.col("pay").isNotNull(), F.struct(F.col("start_date").alias("pay_date"), "pay.*"))
    in_force = days.select(*keys, F.last(source, ignorenulls=True).over(so_far).alias("source"))
    filled = postings.where(missing).drop("salary_start", "salary_end").join(in_force, keys, "left").select("*", "source.*")
    return postings.where(~missing).withColumn("pay_date", F.lit(None).cast("date")).unionByName(filled.drop("source"))
