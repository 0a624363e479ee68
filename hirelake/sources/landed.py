"""Landed API responses: parse, explode and choose the current response per page.

A landed row holds one response body. It is *usable* when the body parses as
JSON and has a top-level ``items`` array; HTTP status is not consulted. Rows
with equal ``fetch_id`` are copies of one response. For every request page the
*current* response is the usable one with the greatest ``fetched_at``, then the
greatest ``fetch_id``; later rows are judged by that time, not by arrival.

Bodies are parsed once, map-side, with a typed schema in which a value of the
wrong JSON type becomes NULL without touching its siblings. Only the narrow
typed records are shuffled, never raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

PAGE_KEYS = ["request_key", "page"]

# Element type for jobs that only count items.
_NO_MEMBERS = T.StructType([])


def whole_number(text: Column) -> Column:
    """Text of a whole number as bigint, else NULL (digits with an optional '-')."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


def with_document(rows: DataFrame, column: str, schema: T.StructType, once: bool = True) -> DataFrame:
    """Add ``column``: the JSON document that ``body`` holds, NULL unless it is exactly one.

    The parser stops after the first value, so the body is read as the only element of an
    array; text behind the document, or a second one, then shows. With ``once`` the array comes out of a
    generator, because the optimizer would otherwise repeat the parsing in every column that refers to it;
    without, a query that needs none of these columns skips the parsing.
    """
    array = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    parsed = rows.select("*", (F.explode(F.array(array)) if once else array).alias("_all"))
    return parsed.withColumn(column, F.when(F.size("_all") == 1, F.col("_all")[0])).drop("_all")


def _envelope(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("items", T.ArrayType(element)), T.StructField("pages", T.StringType())])


def parse_pages(landed: DataFrame, item_schema: T.StructType | None = None) -> DataFrame:
    """Add ``usable``, ``declared_pages``, ``item_count`` and typed ``items`` from ``body``.

    The body is parsed once with the typed item schema. Malformed JSON leaves
    no partial result, so a missing ``items`` means the page is unusable, with
    one exception: an element that is not an object fails the typed array. Only
    for rows without typed items is the body parsed again with items as raw
    JSON text, and each element is then parsed on its own.
    """
    element, once = (item_schema, True) if item_schema is not None else (_NO_MEMBERS, False)
    typed = with_document(landed, "_t", _envelope(element), once).withColumn(
        "body", F.when(F.col("_t.items").isNull(), F.col("body")))
    parsed = with_document(typed, "_r", _envelope(T.StringType()), once)
    items = F.coalesce(F.col("_t.items"),
                       F.transform(F.col("_r.items"), lambda x: F.from_json(x, element, JSON_OPTIONS)))
    usable = F.col("_t.items").isNotNull() | F.col("_r.items").isNotNull()
    return (parsed
            .withColumn("usable", usable)
            .withColumn("items", items)
            .withColumn("declared_pages",
                        F.when(usable, F.coalesce(F.col("_t.pages"), F.col("_r.pages")).try_cast("int")))
            .withColumn("item_count", F.when(usable, F.size(F.col("items"))))
            .drop("_t", "_r", "body"))


META_COLUMNS = ["fetch_id", "request_key", "page", "fetched_at", "usable", "declared_pages", "item_count"]


def page_meta(responses: DataFrame) -> DataFrame:
    """The metadata of parsed responses that page choices need, copies removed."""
    return responses.select(*META_COLUMNS).dropDuplicates(["fetch_id"])


def _newest() -> Column:
    return F.struct(F.col("fetched_at"), F.col("fetch_id"))


def page_stats(responses: DataFrame) -> DataFrame:
    """Per landed (request_key, page): response counts and the current response, from ``parse_pages``.

    Copies are removed per fetch_id first, combined map-side; the grouping key
    is the page, and every aggregate is partial, so no single key can dominate
    a task.
    """
    current = F.struct("fetch_id", "fetched_at", "item_count", "declared_pages")
    return (page_meta(responses).groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("usable")).alias("unusable"),
        F.bool_or(F.col("usable")).alias("has_usable"),
        F.max_by(current, F.when(F.col("usable"), _newest())).alias("current")))


def current_responses(landed: DataFrame) -> DataFrame:
    """The current response of every page that has a usable one."""
    return (page_stats(parse_pages(landed)).where(F.col("has_usable"))
            .select(*PAGE_KEYS, "current.fetch_id", "current.fetched_at",
                    F.col("current.item_count").cast("int").alias("item_count"),
                    F.col("current.declared_pages").cast("int").alias("declared_pages")))


def current_items(responses: DataFrame) -> DataFrame:
    """Typed items (``rec``) of the current response of every page, from ``parse_pages``.

    The newest response of a page is a partial aggregate over whole responses: copies and older ones
    are dropped where they lie, so one row a page and task is shuffled, however often a page
    was fetched. An empty newer response makes an older one non-current.
    """
    newest = responses.where("usable").groupBy(*PAGE_KEYS).agg(
        F.max_by(F.struct("fetch_id", "fetched_at", "items"), _newest()).alias("_cur"))
    return newest.select("_cur.fetch_id", *PAGE_KEYS, "_cur.fetched_at", F.posexplode("_cur.items").alias("pos", "rec"))


def usable_items(responses: DataFrame) -> DataFrame:
    """Typed items (``rec``) of every usable response, copies and retries included, from ``parse_pages``."""
    return responses.where("usable").select("fetch_id", *PAGE_KEYS, "fetched_at", F.posexplode("items").alias("pos", "rec"))


def without_copies(landed: DataFrame) -> DataFrame:
    """One row for each ``fetch_id``. Only the few responses that landed more than once are shuffled."""
    repeated = landed.groupBy("fetch_id").agg(F.count("*").alias("n")).where("n > 1").select("fetch_id")
    return landed.join(repeated, "fetch_id", "left_anti").unionByName(
        landed.join(repeated, "fetch_id", "left_semi").dropDuplicates(["fetch_id"]))


# Everything in front of a number: other characters, and strings as a whole. Possessive, so that it never goes back.
_BEFORE_NUMBER = r'\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)'
_NUMBER = r"(-?[0-9][0-9.eE+-]*+)"
# Marks a string that was a number; it begins with a control character, which JSON text must escape.
_MARK = "\u0001number:"
_MARK_IN_JSON = r"\\u0001number:"


def raw_items(landed: DataFrame) -> DataFrame:
    """One row for each element of every usable response, with its JSON text (``item``), in which numbers are marked strings.

    Parsers give numbers back in a form of their own, so they travel as strings; ``as_written`` turns
    the values taken from an item, or the whole item, into the text that the body had.
    """
    body = F.regexp_replace("body", _BEFORE_NUMBER + _NUMBER, f'$1"{_MARK_IN_JSON}$2"')
    return (with_document(without_copies(landed).withColumn("body", body), "_r", _envelope(T.StringType()))
            .where(F.col("_r.items").isNotNull())
            .select("fetch_id", *PAGE_KEYS, "fetched_at", F.posexplode("_r.items").alias("pos", "item")))


def as_written(value: Column) -> Column:
    """Text of a value from ``raw_items``: numbers as in the body, alone or inside JSON text."""
    inside = F.regexp_replace(value, rf'"{_MARK_IN_JSON}([^"]*)"', "$1")
    return F.when(value.startswith(_MARK), F.substr(value, F.lit(len(_MARK) + 1))).otherwise(inside)
