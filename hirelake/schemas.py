"""Table and payload schemas.

Stored tables mirror the job board database: surrogate keys are 64-bit,
``float`` columns are doubles, and VARCHAR(n) limits are checked by the quality
jobs rather than by the storage format. Landed tables hold one API response per
row. JSON payload schemas list only the members the jobs read; ids are read as
text because the board sends them as strings or numbers.
"""

from pyspark.sql import types as T

EXCHANGE_RATE = T.StructType([
    T.StructField("cur_code", T.StringType()),
    T.StructField("cur_rate", T.DoubleType()),
])

EMPLOYERS = T.StructType([
    T.StructField("employer_id", T.LongType()),
    T.StructField("employer_outid", T.LongType()),
    T.StructField("empl_name", T.StringType()),
    T.StructField("empl_url", T.StringType()),
])

VACANCY_FIELDS = [
    T.StructField("vac_id", T.LongType()),
    T.StructField("vac_outid", T.LongType()),
    T.StructField("vac_name", T.StringType()),
    T.StructField("employer_id", T.LongType()),
    T.StructField("vac_url", T.StringType()),
    T.StructField("sal_from", T.DoubleType()),
    T.StructField("sal_to", T.DoubleType()),
    T.StructField("sal_currency", T.StringType()),
    T.StructField("sal_gross", T.BooleanType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("vac_requirements", T.StringType()),
]
VACANCIES = T.StructType(VACANCY_FIELDS)

# Column order of vacancies tables written by the load jobs.
VACANCY_OUTPUT_COLUMNS = [
    "vac_id", "vac_outid", "employer_id", "vac_name", "vac_url", "sal_from", "sal_to",
    "sal_currency", "sal_gross", "area_name", "address", "vac_requirements",
]

LANDED_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CURRENCY_DICTS = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TABLE_SCHEMAS = {
    "exchange_rate": EXCHANGE_RATE,
    "employers": EMPLOYERS,
    "vacancies": VACANCIES,
    "employer_pages": LANDED_PAGES,
    "vacancy_pages": LANDED_PAGES,
    "currency_dicts": CURRENCY_DICTS,
}

# Declared limits of the stored vacancies table (VARCHAR(n)), in code points.
VACANCY_LENGTH_LIMITS = [("vac_name", 255), ("vac_url", 255), ("area_name", 200), ("address", 255)]

# One vacancy item. Typed leaves turn a value of the wrong JSON type into NULL
# without touching sibling members.
VACANCY_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("alternate_url", T.StringType()),
    T.StructField("salary", T.StructType([
        T.StructField("from", T.DoubleType()),
        T.StructField("to", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("gross", T.BooleanType()),
    ])),
    T.StructField("area", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("address", T.StructType([T.StructField("raw", T.StringType())])),
    T.StructField("snippet", T.StructType([T.StructField("requirement", T.StringType())])),
])

# The same with the time of publication, which no stored table keeps.
PUBLISHED_VACANCY_ITEM = T.StructType([*VACANCY_ITEM.fields, T.StructField("published_at", T.StringType())])

EMPLOYER_ITEM = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("alternate_url", T.StringType()),
])

# One entry of a currency dictionary's currency array.
CURRENCY_ENTRY = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])
