"""Jobs that prepare requirement snippets for display."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.html import strip_html as strip_html_expr
from hirelake.functions.wrap import DEFAULT_WIDTH, wrapped_lines
from hirelake.sources.tables import read_table


def _requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    return (read_table(spark, data_dir, "vacancies").select("vac_id", "vac_requirements")
            .where(F.col("vac_requirements").isNotNull()))


def _lines(df: DataFrame, text: str, width: int) -> DataFrame:
    return (df.select("vac_id", F.posexplode(wrapped_lines(F.col(text), width)).alias("pos", "line"))
            .select("vac_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every vacancy's requirements snippet."""
    return _requirements(spark, data_dir).select("vac_id", strip_html_expr(F.col("vac_requirements")).alias("plain"))


def wrap_text(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Requirements split into display lines of at most ``width`` characters."""
    return _lines(_requirements(spark, data_dir), "vac_requirements", width)


def requirement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requirements with HTML stripped, then split into display lines of 134 characters."""
    plain = strip_html(spark, data_dir)
    return _lines(plain, "plain", DEFAULT_WIDTH)
