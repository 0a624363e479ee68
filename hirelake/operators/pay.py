"""What vacancies pay compared with others: peers, publication time, learned estimates."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.income import net_income
from hirelake.functions.text import normal_name, words_of
from hirelake.operators.loads import latest_per
from hirelake.operators.numbering import number_rows
from hirelake.operators.reports import price_vacancies
from hirelake.session import materialize

SALARY = ["sal_from", "sal_to", "sal_gross", "sal_currency"]


class NothingToLearnFrom(RuntimeError):
    """Fewer than two vacancies state a salary."""


def peer_pay(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """Each paid vacancy with the number of its peers (equal titles) and the exact median of their incomes.

    All vacancies are numbered once in the order of title and income. A title's vacancies are then a run of
    numbers, and the rows in the middle of each run give the medians, so no title is gathered in one task.
    """
    paid = price_vacancies(vacancies.select("vac_id", "vac_name", *SALARY), rates).where("income > 0").select(
        "vac_id", "income", normal_name(F.col("vac_name")).alias("title"))
    numbered = materialize(number_rows(paid, [F.col("title").asc(), F.col("income").asc(), F.col("vac_id").asc()]), "titles")
    runs = numbered.groupBy("title").agg(F.min("n").alias("first"), F.count("*").alias("peers"))
    middle = F.array_distinct(F.array(*[(F.col("first") + F.floor(at / 2)).cast("long") for at in (F.col("peers") - 1, F.col("peers"))]))
    medians = runs.select("title", "peers", F.explode(middle).alias("n")).join(numbered.select("n", "income"), "n").groupBy(
        "title", "peers").agg(F.avg("income").alias("median_income"))
    return numbered.join(medians, "title").select("vac_id", "income", "peers", "median_income")


def spread_by_title_word(vacancies: DataFrame, rates: DataFrame) -> DataFrame:
    """Take-home gap and ratio between a salary's bounds, averaged over the vacancies of each city and title word."""
    ranged = price_vacancies(vacancies.select("area_name", "vac_name", *SALARY).where("sal_from > 0 AND sal_to > 0"), rates)
    pay = lambda bound: net_income(F.lit(None).cast("double"), bound, F.col("sal_gross"), F.col("rate"))
    return ranged.select("area_name", F.explode(F.array_distinct(words_of(F.col("vac_name")))).alias("word"),
                         pay(F.least("sal_from", "sal_to")).alias("low"), pay(F.greatest("sal_from", "sal_to")).alias("high")).groupBy(
        "area_name", "word").agg(F.count("*").alias("vacancies"), F.avg(F.col("high") - F.col("low")).alias("avg_gap"),
                                 F.avg(F.col("high") / F.col("low")).alias("avg_ratio"))


def publication_time(text: Column) -> Column:
    """An ISO 8601 time with an offset as a timestamp, else NULL."""
    complete = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$")
    plain = F.regexp_replace(F.replace(text, F.lit(","), F.lit(".")), r"([+-]\d\d)(\d\d)$", "$1:$2")
    return F.when(complete, F.regexp_replace(plain, r"(T\d\d:\d\d)([Z+-])", "$1:00$2").try_cast("timestamp"))


def rate_periods(history: DataFrame) -> DataFrame:
    """For each currency and day the periods in which one rate held, from the rates of all responses.

    A rate holds until the next response that gives one; the oldest also holds before. Only days between a
    currency's first and last rate are listed (``first_day``, ``last_day``), one row for each period that touches the day.
    """
    known = history.where("cur_rate IS NOT NULL")
    at = known.groupBy("cur_code", "fetched_at").agg(
        F.max_by("cur_rate", "fetch_id").alias("rate"), F.min_by("cur_rate", "fetch_id").alias("earlier_rate"))
    # A currency has one row a response, a few a day.
    currency = Window.partitionBy("cur_code")
    periods = at.select("cur_code", "rate", "earlier_rate", F.col("fetched_at").alias("start"),
                        F.lead("fetched_at").over(currency.orderBy("fetched_at")).alias("end"),
                        F.min("fetched_at").over(currency).alias("first"), F.max("fetched_at").over(currency).alias("last"))
    before = periods.where("start = first").select("cur_code", F.col("earlier_rate").alias("rate"), F.lit(None).cast("timestamp").alias("start"),
                                                   F.col("first").alias("end"), "first", "last")
    day = lambda time: F.to_date(time)
    return periods.drop("earlier_rate").unionByName(before).select(
        "cur_code", "rate", "start", "end", day("first").alias("first_day"), day("last").alias("last_day"),
        F.explode(F.sequence(day(F.coalesce("start", "first")), day(F.coalesce("end", "last")))).alias("day"))


def pay_by_month(records: DataFrame, history: DataFrame) -> DataFrame:
    """Vacancies and mean take-home pay per month of publication and city, at the exchange rates of that time.

    ``records`` are crawled vacancies with ``published_at``; the latest of each vac_outid counts. A record meets only
    the rates of its own day, or of the nearest day that has any.
    """
    latest = latest_per(records.where("vac_outid IS NOT NULL"), ["vac_outid"],
                        ["published_at", "area_name", *SALARY]).withColumn("published", publication_time(F.col("published_at")))
    periods = materialize(rate_periods(history), "rate-periods")
    bounds = periods.select(F.col("cur_code").alias("sal_currency"), "first_day", "last_day").distinct()
    dated = latest.where("published IS NOT NULL").join(bounds, "sal_currency", "left").withColumn(
        "day", F.greatest(F.least(F.to_date("published"), "last_day"), "first_day"))
    rated = dated.join(periods.select(F.col("cur_code").alias("sal_currency"), "day", "rate", "start", "end"), ["sal_currency", "day"], "left")
    fits = F.coalesce(F.col("start") <= F.col("published"), F.lit(True)) & F.coalesce(F.col("published") < F.col("end"), F.lit(True))
    income = net_income(F.col("sal_from"), F.col("sal_to"), F.col("sal_gross"), F.coalesce("rate", F.lit(1.0)))
    return rated.where(fits).select("area_name", F.date_format("published", "yyyy-MM").alias("month"), income.alias("income")).groupBy(
        "month", "area_name").agg(F.count("*").alias("vacancies"), F.count_if(F.col("income") > 0).alias("paid"),
                                  F.avg(F.when(F.col("income") > 0, F.col("income"))).alias("avg_income"))


def changed_pay(crawl: DataFrame, vacancies: DataFrame, employers: DataFrame, rates: DataFrame) -> DataFrame:
    """Stored vacancies whose take-home pay differs from that of the crawled row with their employer and external id."""
    keys = ["employer_id", "vac_outid"]
    old = price_vacancies(vacancies.select("vac_id", *keys, *SALARY), rates).select("vac_id", *keys, F.col("income").alias("old_income"))
    new = price_vacancies(crawl.select("vac_name", *keys, *SALARY), rates).select("vac_name", *keys, F.col("income").alias("new_income"))
    return old.join(new, keys).where("old_income <> new_income").join(employers.select("employer_id", "empl_name"), "employer_id").select(
        "vac_id", "vac_outid", "empl_name", "vac_name", "old_income", "new_income")


#: Parts that the vacancies are dealt into; a part's estimates are learned from the other parts.
FOLDS = 4
#: Places that words are hashed to.
FEATURES = 1 << 16
#: Weight of the model's squared coefficients, which keeps rare words from being learned by heart.
REGULARISATION = 0.01


def estimate_pay(vacancies: DataFrame, rates: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Each vacancy's income and the pay to expect from its title, city and requirements.

    A linear model of the logarithm of income is fitted for each part of the vacancies on the paid ones of all
    other parts, so a vacancy's own salary never reaches its estimate, and shifted so that it is too high as often as too
    low. Where so few vacancies are paid that a part has no others to learn from, the estimate is the
    mean (of logarithms) of all other paid vacancies.
    """
    tokens = lambda mark, words: F.transform(F.array_distinct(F.coalesce(words, F.array())), lambda w: F.concat(F.lit(mark), w))
    title = normal_name(F.col("vac_name"))
    seen = F.concat(tokens("t:", words_of(F.col("vac_name"))), tokens("r:", words_of(F.col("vac_requirements"))),
                    tokens("n:", F.array(F.coalesce(title, F.lit("")))), tokens("a:", F.array(F.coalesce("area_name", F.lit("")))))
    priced = price_vacancies(vacancies.select("vac_id", "vac_name", "area_name", "vac_requirements", *SALARY), rates)
    paid = F.col("income") > 0
    rows = priced.select("vac_id", "income", seen.alias("seen"), F.when(paid, F.log("income")).alias("log_income"),
                         F.pmod(F.xxhash64("vac_id"), F.lit(folds)).cast("int").alias("fold"))
    rows = materialize(rows, "pay-words")
    counts = {r.fold: (r.n, r.total) for r in rows.where(paid).groupBy("fold").agg(
        F.count("*").alias("n"), F.sum("log_income").alias("total")).collect()}
    n, total = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if n < 2:
        raise NothingToLearnFrom("fewer than two vacancies state a salary")
    if len(counts) < 2:
        own = F.when(paid, F.col("log_income"))
        mean = (F.lit(total) - F.coalesce(own, F.lit(0.0))) / (F.lit(n) - F.when(paid, 1).otherwise(0))
        return rows.select("vac_id", "income", F.exp(mean).alias("estimate"))
    hashed = HashingTF(inputCol="seen", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)
    parts = []
    for fold in range(folds):
        others = hashed.where(paid & (F.col("fold") != fold)).select("features", "log_income")
        model = LinearRegression(featuresCol="features", labelCol="log_income", predictionCol="log_estimate", solver="l-bfgs",
                                 regParam=REGULARISATION, maxIter=20, standardization=False).fit(others)
        shift = model.transform(others).agg(F.percentile_approx(F.col("log_income") - F.col("log_estimate"), 0.5)).first()[0]
        parts.append(model.transform(hashed.where(F.col("fold") == fold)).select(
            "vac_id", "income", F.exp(F.col("log_estimate") + F.lit(shift)).alias("estimate")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
