"""Quality rules for documents: text statistics and lines shared across a host's documents.

A line that many different documents of one host carry is boilerplate. Lines are
normalised (case, white space and digits don't count) and hashed, documents are
counted per host and line, and lines above the limit are removed. A document
left with too little of its text is rejected. Documents with equal texts count as one.

Near copies of one article share most of its lines, so a host with many of them loses
them all. To keep one of them, let the first document with a line keep it (``spare_first``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.texts import WORD_GAP
from hirelake.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_DOCUMENTS = 100
MIN_LEFT_PERCENT = 20

_GAP = WORD_GAP.replace("\\", "\\\\")


#: A line's hash within its host.
_LINE_KEY = r"""xxhash64(source IS NULL, source, trim(regexp_replace(lower(line), '[\\x20\\x09-\\x0D0-9]+', ' ')))"""
#: What names a row, with the hash of its text.
_OWNER = "xxhash64(doc_id IS NULL, doc_id, source IS NULL, source)"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, source, text) as one row a document with its statistics and hashed lines."""
    words = docs.selectExpr(
        "doc_id", "source", "xxhash64(text) AS digest", "coalesce(text, '') AS text").selectExpr(
        "doc_id", "digest", "source", "text", f"array_remove(split(text, '{_GAP}'), '') AS words",
        r"filter(split(text, '\n'), line -> line RLIKE '[^\\x20\\x09-\\x0D]') AS lines",
        r"CAST(length(regexp_replace(text, '[^#*$%&|<>]+', '')) AS bigint) AS n_symbols")
    hashed = words.selectExpr(
        "doc_id", "digest", "n_symbols", "CAST(size(words) AS bigint) AS n_words",
        "CAST(length(array_join(words, '')) AS bigint) AS word_chars",
        "CAST(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        f"transform(lines, line -> struct({_LINE_KEY} AS key, length(line) AS chars)) AS lines", f"{_OWNER} AS owner",
        "transform(words, word -> xxhash64(word)) AS hashes")
    triples = hashed.selectExpr(
        "* EXCEPT (hashes)",
        """CASE WHEN n_words > 2 THEN transform(slice(hashes, 1, size(hashes) - 2),
                (h, i) -> shiftright(xxhash64(h, hashes[i + 1], hashes[i + 2]), 1)) ELSE array() END AS triples""")
    # Each triple's hash and place in one number, so that sorting brings equal triples together.
    placed = triples.selectExpr(
        "* EXCEPT (triples)", "sort_array(transform(triples, (h, i) -> h - pmod(h, n_words) + i)) AS placed")
    repeated = placed.selectExpr(
        "* EXCEPT (placed)",
        """sort_array(transform(filter(placed, (x, i) ->
                x - pmod(x, n_words) = get(placed, i - 1) - pmod(get(placed, i - 1), n_words)
                OR x - pmod(x, n_words) = get(placed, i + 1) - pmod(get(placed, i + 1), n_words)),
            x -> pmod(x, n_words))) AS repeated""")
    return repeated.selectExpr(
        "* EXCEPT (repeated)",
        """aggregate(repeated, named_struct('n', 0L, 'end', 0L),
                (a, at) -> named_struct('n', a.n + at + 3 - greatest(a.end, at), 'end', at + 3), a -> a.n)
            AS n_repeat_words""")


def judge_documents(docs: DataFrame, min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
                    max_documents: int = MAX_DOCUMENTS, min_left_percent: int = MIN_LEFT_PERCENT,
                    spare_first: bool = False) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, source, text) with its statistics and verdict.

    Columns: doc_id; n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words;
    base_failed (too short, or too many words in repeated runs of three); removed_percent
    (share of the line characters that are boilerplate); kept; digest (a hash of the text, which with
    doc_id names the row); text without its boilerplate lines; and ``row``, if ``docs`` has it.
    The statistics are those of the text as given. ``source`` is the host;
    documents with a null source form one host. With ``spare_first`` the document with the smallest doc_id (null
    first) among those that carry a line keeps it, however common the line is. A null text has no words and fails. Repeated
    rows are judged one by one. An empty table gives an empty table.
    """
    judged = materialize(text_statistics(docs).withColumn("row_id", F.monotonically_increasing_id()), "lines")
    name = F.struct("owner", "digest")
    carried = judged.select("doc_id", "digest", name.alias("name"), F.explode(
        F.expr("array_distinct(transform(lines, line -> line.key))")).alias("key"))
    common = carried.groupBy("key", "digest").agg(F.min(F.struct("doc_id", "name")).alias("first")).groupBy("key").agg(
        F.count("*").alias("documents"), F.min("first")["name"].alias("first")).where(
        F.col("documents") > max_documents).select("key", "first")
    lines = judged.select("row_id", name.alias("name"), F.explode("lines").alias("line")).select("row_id", "name", "line.*")
    spared = F.lit(spare_first) & (F.col("name") == F.col("first"))
    removed = lines.join(common, "key").where(~spared).groupBy("row_id").agg(
        F.sum("chars").alias("removed"), F.collect_set("key").alias("gone"))
    total = F.expr("aggregate(lines, 0L, (n, line) -> n + line.chars)")
    out = judged.withColumn("chars", total).drop("lines").join(removed, "row_id", "left")
    share = F.coalesce(100 * F.col("removed") / F.col("chars"), F.lit(0.0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    verdicts = out.select("owner", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & (share <= 100 - min_left_percent)).alias("kept"),
                          share.alias("removed_percent"), "gone").dropDuplicates(["owner", "digest"])
    left = F.expr(f"""CASE WHEN gone IS NULL THEN text ELSE array_join(
        filter(split(text, '\\n'), line -> NOT array_contains(gone, {_LINE_KEY})), '\\n') END""")
    more = [c for c in docs.columns if c == "row"]
    return docs.select("doc_id", "source", "text", *more, F.expr(_OWNER).alias("owner"), F.xxhash64("text").alias("digest")).join(
        verdicts, ["owner", "digest"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_percent", "digest", left.alias("text"), *more)
