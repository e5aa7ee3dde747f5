"""Jobs over text files kept as lines: ``file_path, line_no, line`` tables.

A file is its rows in ``line_no`` order, each followed by one line feed.
Tables: ``doc_lines`` (prose), ``timed_lines`` (``HH:mm payload``) and
``tool_lines`` (``tool words...``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.text import first_token, utf16_length, utf8_length
from skein.operators import aggregates, ids, organize
from skein.operators.overlap import token_overlap_join
from skein.session import materialize, new_job_dir, table
from skein.sources.compact import compact
from skein.sources.fanout import Route, fan_out
from skein.sources.lines import LZOP_CODEC, read_lines, write_text
from skein.sources.sequence import write_sequence_file

LINE_COLUMNS = ["file_path", "line_no", "line"]
SPLIT_MODES = ("space", "ws", "ws_plus")
TOOL_BINS = ("hadoop", "hive")
UNKNOWN_BIN = "unknown"
# Fixed key bounds of the three time ranges.
TIME_BOUNDS = ("12:00", "13:00")


def _lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return table(spark, tables_dir, name).select(*LINE_COLUMNS)


# ---------------------------------------------------------------- tokens


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (split mode, line, token) with the token's position in its line."""
    lines = _lines(spark, tables_dir, "doc_lines")
    parts = [
        aggregates.explode_tokens(lines, "line", mode, keep=["file_path", "line_no"], position=True)
        .withColumn("mode", F.lit(mode))
        for mode in SPLIT_MODES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("mode", "file_path", "line_no", "position", "token")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each space-separated token; written as ``word TAB count`` text."""
    job = new_job_dir(spark, "word_count")
    counts = materialize(aggregates.word_count(_lines(spark, tables_dir, "doc_lines")), f"{job}/result")
    write_text(counts, f"{job}/counts", ["word", "count"])
    return counts


def word_count_job(spark: SparkSession, input_path: str, output_path: str, replace: bool = False) -> DataFrame:
    """Word count over a folder of plain or gzip text files, written as ``word TAB count``.

    With ``replace`` an existing output folder is replaced; otherwise it is an error.
    """
    counts = aggregates.word_count(read_lines(spark, input_path))
    write_text(counts, output_path, ["word", "count"], mode="overwrite" if replace else "errorifexists")
    return counts


WORD_COUNT_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM doc_lines)
SELECT tok AS word, count(*) AS count FROM (SELECT unnest(toks) AS tok FROM t) GROUP BY tok
"""


def top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by the token."""
    counts = aggregates.word_count(_lines(spark, tables_dir, "doc_lines"))
    return organize.top_k(counts, [F.col("count").desc(), F.col("word").asc()], k).select(
        "rank", "word", "count"
    )


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) w ORDER BY count DESC, word LIMIT 10
"""


def token_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per token: distinct files containing it and total occurrences."""
    toks = aggregates.explode_tokens(_lines(spark, tables_dir, "doc_lines"), "line", "space", keep=["file_path"])
    return aggregates.distinct_and_total(toks, "token", "file_path", "files", "occurrences")


TOKEN_FILE_COUNTS_SQL = """
WITH t AS (
  SELECT file_path,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS toks
  FROM doc_lines),
u AS (SELECT file_path, unnest(toks) AS token FROM t)
SELECT token, count(DISTINCT file_path) AS files, count(*) AS occurrences FROM u GROUP BY token
"""


def distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary of whitespace-run tokens; written one token per line."""
    job = new_job_dir(spark, "distinct_tokens")
    vocab = materialize(aggregates.distinct_tokens(_lines(spark, tables_dir, "doc_lines")), f"{job}/result")
    write_text(vocab, f"{job}/tokens", ["token"])
    return vocab


DISTINCT_TOKENS_SQL = """
WITH t AS (
  SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') END AS toks
  FROM doc_lines)
SELECT DISTINCT unnest(toks) AS token FROM t
"""


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token's files and lines, saved as a table."""
    index = aggregates.inverted_index(_lines(spark, tables_dir, "doc_lines"))
    return materialize(index, new_job_dir(spark, "inverted_index"))


INVERTED_INDEX_SQL = """
WITH t AS (
  SELECT file_path, line_no,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]+') END AS toks
  FROM doc_lines),
u AS (SELECT file_path, line_no, unnest(toks) AS token FROM t)
SELECT token, file_path, list_sort(list(DISTINCT line_no)) AS line_nos, count(*) AS occurrences
FROM u GROUP BY token, file_path
"""


def token_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of different lines sharing at least three distinct tokens."""
    pairs = token_overlap_join(_lines(spark, tables_dir, "doc_lines"), min_shared=3, mode="ws")
    return pairs.select(
        F.col("left_file_path").alias("left_path"),
        "left_line_no",
        F.col("right_file_path").alias("right_path"),
        "right_line_no",
        "shared_tokens",
        "left_line",
        "right_line",
    )


# ---------------------------------------------------------------- counts


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of lines, written as one text value."""
    result = aggregates.line_count(_lines(spark, tables_dir, "doc_lines"))
    path = new_job_dir(spark, "line_count")
    write_text(result.coalesce(1), path, ["count"])
    return spark.read.text(path).select(F.col("value").cast("bigint").alias("count"))


LINE_COUNT_SQL = "SELECT count(*) AS count FROM doc_lines"


def line_counter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines counted as a side metric of one pass; the count is written as one text value."""
    lines, obs = aggregates.observed_count(_lines(spark, tables_dir, "doc_lines"), "lines")
    lines.write.format("noop").mode("overwrite").save()
    value = obs.get["lines"]
    path = new_job_dir(spark, "line_counter")
    spark.createDataFrame([(str(value),)], "value string").coalesce(1).write.text(path)
    return spark.createDataFrame([("lines", value)], "counter string, value bigint")


LINE_COUNTER_SQL = "SELECT 'lines' AS counter, count(*) AS value FROM doc_lines"


def duplicate_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts occurring in two or more rows, with copies and distinct files."""
    stats = aggregates.distinct_and_total(_lines(spark, tables_dir, "doc_lines"), "line", "file_path", "files", "copies")
    return stats.where(F.col("copies") >= 2).select("line", "copies", "files")


DUPLICATE_LINE_COUNTS_SQL = """
SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files FROM doc_lines
GROUP BY line HAVING count(*) >= 2
"""


def per_file_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes (UTF-8, one line feed per line) of each file."""
    return (
        _lines(spark, tables_dir, "doc_lines")
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            (F.sum(utf8_length("line")) + F.count(F.lit(1))).cast("bigint").alias("bytes"),
        )
    )


PER_FILE_LINE_COUNTS_SQL = """
SELECT file_path, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM doc_lines GROUP BY file_path
"""


# ---------------------------------------------------------------- offsets and ids


def line_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its byte offset in its file; written as ``offset TAB line``."""
    job = new_job_dir(spark, "line_offsets")
    out = ids.line_offsets(_lines(spark, tables_dir, "timed_lines")).select(
        "file_path", "line_no", "offset", "line"
    )
    out = materialize(out, f"{job}/result")
    write_text(out, f"{job}/lines", ["offset", "line"])
    return out


def _offsets_sql(tbl: str) -> str:
    return f"""
SELECT file_path, line_no,
       CAST(coalesce(sum(octet_length(encode(line)) + 1) OVER (PARTITION BY file_path ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS offset, line
FROM {tbl}
"""


LINE_OFFSETS_SQL = _offsets_sql("timed_lines")


def unique_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique IDs assigned inside each task, with each line's byte offset."""
    job = new_job_dir(spark, "unique_line_ids")
    with_ids = ids.unique_ids(_lines(spark, tables_dir, "timed_lines"))
    out = ids.line_offsets(with_ids).select("id", "file_path", "line_no", "offset", "line")
    out = materialize(out, f"{job}/result")
    write_text(out, f"{job}/lines", ["id", F.concat_ws(",", F.col("offset").cast("string"), "line")])
    return out


def time_key(col: str = "line"):
    """Sort key of a timed line: its first whitespace-separated token."""
    return first_token(col)


def dense_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free IDs 1..n ordered by leading time token, with its range bucket.

    Written as ``id TAB line`` text, one file per range, in ID order.
    """
    lines = _lines(spark, tables_dir, "timed_lines").withColumn("key", time_key())
    lines = lines.withColumn("bucket", organize.bucket_of(F.coalesce("key", F.lit("")), TIME_BOUNDS))
    numbered = ids.dense_ids(
        lines,
        [F.col("key").asc_nulls_first(), F.col("line"), F.col("file_path"), F.col("line_no")],
    )
    job = new_job_dir(spark, "dense_line_ids")
    out = materialize(numbered.select("id", "bucket", "file_path", "line_no", "line"), f"{job}/result")
    laid = out.repartitionById(len(TIME_BOUNDS) + 1, F.col("bucket")).sortWithinPartitions("id")
    write_text(laid, f"{job}/ranges", ["id", "line"])
    return out


def _time_key_sql(tbl: str) -> str:
    return f"""
SELECT *, CASE WHEN regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]+') THEN NULL
               ELSE regexp_extract(line, '^[^ \\t\\n\\x0B\\f\\r]*') END AS key
FROM {tbl}
"""


DENSE_LINE_IDS_SQL = f"""
WITH k AS ({_time_key_sql('timed_lines')})
SELECT row_number() OVER (ORDER BY key NULLS FIRST, line, file_path, line_no) AS id,
       CAST(CASE WHEN key IS NULL OR key < '12:00' THEN 0 WHEN key < '13:00' THEN 1 ELSE 2 END AS INTEGER) AS bucket,
       file_path, line_no, line
FROM k
"""


def range_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per time range and each range's first dense ID."""
    lines = _lines(spark, tables_dir, "timed_lines").withColumn("key", time_key())
    lines = lines.withColumn("bucket", organize.bucket_of(F.coalesce("key", F.lit("")), TIME_BOUNDS))
    return ids.range_offsets(lines, "bucket", len(TIME_BOUNDS) + 1)


RANGE_COUNTS_SQL = f"""
WITH k AS ({_time_key_sql('timed_lines')}),
b AS (SELECT CASE WHEN key IS NULL OR key < '12:00' THEN 0 WHEN key < '13:00' THEN 1 ELSE 2 END AS bucket FROM k),
c AS (SELECT r.bucket, count(b.bucket) AS count FROM (SELECT unnest([0, 1, 2]) AS bucket) r
      LEFT JOIN b ON r.bucket = b.bucket GROUP BY r.bucket)
SELECT CAST(bucket AS INTEGER) AS bucket, count,
       CAST(1 + coalesce(sum(count) OVER (ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS start_id
FROM c
"""


def hourly_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per hour of the leading ``H:mm`` / ``HH:mm`` token (NULL when there is none)."""
    key = time_key()
    m = F.regexp_extract(key, "\\A([0-9]{1,2}):([0-5][0-9])\\z", 1)
    hour = F.when(key.rlike("\\A[0-9]{1,2}:[0-5][0-9]\\z"), m.cast("int"))
    hour = F.when(hour <= 23, hour)
    return (
        _lines(spark, tables_dir, "timed_lines")
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


HOURLY_LINE_COUNTS_SQL = f"""
WITH k AS ({_time_key_sql('timed_lines')}),
h AS (SELECT CASE WHEN regexp_full_match(key, '[0-9]{{1,2}}:[0-5][0-9]')
                   AND CAST(split_part(key, ':', 1) AS INTEGER) <= 23
              THEN CAST(split_part(key, ':', 1) AS INTEGER) END AS hour FROM k)
SELECT hour, count(*) AS lines FROM h GROUP BY hour
"""


# ---------------------------------------------------------------- organisation


def bin_by_tool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tool line labelled ``hadoop``, ``hive`` or ``unknown``; one output folder per bin.

    Map-only: the writer splits rows by bin inside each task, with no shuffle.
    """
    binned = organize.bin_rows(_lines(spark, tables_dir, "tool_lines"), first_token("line"), TOOL_BINS, UNKNOWN_BIN)
    out = binned.select("bin", *LINE_COLUMNS)
    write_text(out, new_job_dir(spark, "bin_by_tool"), ["line"], partition_by=["bin"])
    return out


def _bin_sql(tbl: str) -> str:
    return f"""
SELECT CASE WHEN regexp_extract(line, '^[^ \\t\\n\\x0B\\f\\r]*') IN ('hadoop', 'hive')
            THEN regexp_extract(line, '^[^ \\t\\n\\x0B\\f\\r]*') ELSE 'unknown' END AS bin,
       file_path, line_no, line
FROM {tbl}
"""


BIN_BY_TOOL_SQL = _bin_sql("tool_lines")


def tool_bin_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per bin; all three bins are present."""
    binned = organize.bin_rows(_lines(spark, tables_dir, "tool_lines"), first_token("line"), TOOL_BINS, UNKNOWN_BIN)
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("lines"))
    bins = spark.createDataFrame([(b,) for b in (*TOOL_BINS, UNKNOWN_BIN)], "bin string")
    return bins.join(counts, "bin", "left").select("bin", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


TOOL_BIN_COUNTS_SQL = f"""
SELECT b.bin, count(t.bin) AS lines FROM (SELECT unnest(['hadoop', 'hive', 'unknown']) AS bin) b
LEFT JOIN ({BIN_BY_TOOL_SQL}) t ON t.bin = b.bin GROUP BY b.bin
"""


def shuffle_rows(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The tool lines in a seeded random order, ``position`` 0..n-1; written in that order."""
    job = new_job_dir(spark, "shuffle_rows")
    out = organize.shuffle_rows(_lines(spark, tables_dir, "tool_lines"), seed, ["file_path", "line_no"]).select(
        "position", *LINE_COLUMNS
    )
    out = materialize(out, f"{job}/result")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = out.repartitionByRange(n, "position").sortWithinPartitions("position")
    write_text(laid, f"{job}/shuffled", ["line"])
    return out


# ---------------------------------------------------------------- sinks


def fan_out_by_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines to ``main``, even-offset lines to ``even``, odd-offset line lengths to ``odd``.

    ``main`` and ``even`` are written as ``offset TAB line`` text, ``odd`` as
    a binary key/value file of offset and UTF-16 length.
    """
    job = new_job_dir(spark, "fan_out_by_offset")
    lines = materialize(ids.line_offsets(_lines(spark, tables_dir, "doc_lines")), f"{job}/offsets")
    base = f"{job}/routes"

    def text_writer(df: DataFrame, path: str) -> None:
        write_text(df, path, ["offset", "line"])

    def seq_writer(df: DataFrame, path: str) -> None:
        write_sequence_file(df, path, "offset", "length")

    even = F.col("offset") % 2 == 0
    routes = {
        "main": Route(None, ["file_path", "line_no", "offset", "line"], text_writer),
        "even": Route(even, ["file_path", "line_no", "offset", "line"], text_writer),
        "odd": Route(~even, ["file_path", "line_no", "offset", utf16_length("line").alias("length")], seq_writer),
    }
    outs = fan_out(lines, base, routes)
    parts = []
    for name, df in outs.items():
        if "length" not in df.columns:
            df = df.withColumn("length", F.lit(None).cast("int"))
        else:
            df = df.withColumn("line", F.lit(None).cast("string"))
        parts.append(df.withColumn("route", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("route", "file_path", "line_no", "offset", "line", "length")


# Lines per input split when a large file is divided, as a file reader splits big files.
LINES_PER_SPLIT = 1_000_000


def compress_compact(
    spark: SparkSession,
    tables_dir: str,
    num_files: int = 5,
    lines_per_split: int = LINES_PER_SPLIT,
    output_path: str | None = None,
) -> DataFrame:
    """The doc lines rewritten as ``num_files`` lzop files, read back.

    Lines of one input split (a block of at most ``lines_per_split`` consecutive
    lines of a file) stay together and in order in one output file, so a very
    large file is spread over several output files instead of one task. Few or
    short files are split more finely, so every output file is written as long
    as there are that many lines. ``output_path`` must not exist; by default it
    is a new job folder.
    """
    path = output_path or new_job_dir(spark, "compress_compact")
    lines = _lines(spark, tables_dir, "doc_lines")
    lines_per_split = max(1, min(lines_per_split, lines.count() // num_files))
    lines = lines.withColumn(
        "split", ((F.col("line_no") - 1) / lines_per_split).cast("bigint")
    )
    compact(
        lines,
        path,
        num_files=num_files,
        codec=LZOP_CODEC,
        group_by=["file_path", "split"],
        order_by=["line_no"],
    )
    return read_lines(spark, path, line_sep="\n").select("line")


COMPRESS_COMPACT_SQL = "SELECT line FROM doc_lines"


# All ordered pairs of rows with different texts sharing three distinct tokens, by brute force.
TOKEN_OVERLAP_PAIRS_SQL = """
WITH t AS (
  SELECT file_path, line_no, line,
         list_distinct(CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END) AS toks
  FROM doc_lines)
SELECT a.file_path AS left_path, a.line_no AS left_line_no, b.file_path AS right_path, b.line_no AS right_line_no,
       list_sort(list_intersect(a.toks, b.toks)) AS shared_tokens, a.line AS left_line, b.line AS right_line
FROM t a JOIN t b ON a.line <> b.line
WHERE len(list_intersect(a.toks, b.toks)) >= 3
"""


def _split_sql(mode: str) -> str:
    ws = "[ \\t\\n\\x0B\\f\\r]"
    delim, trail = {"space": (" ", " +$"), "ws": (ws, ws + "+$"), "ws_plus": (ws + "+", ws + "+$")}[mode]
    return (
        f"CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '{trail}', '') = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(regexp_replace(line, '{trail}', ''), '{delim}') END"
    )


TOKEN_ROWS_SQL = (
    "WITH m AS ("
    + " UNION ALL ".join(
        f"SELECT '{mode}' AS mode, file_path, line_no, {_split_sql(mode)} AS toks FROM doc_lines"
        for mode in SPLIT_MODES
    )
    + ")\nSELECT mode, file_path, line_no, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,"
    " unnest(toks) AS token FROM m"
)

FAN_OUT_BY_OFFSET_SQL = f"""
WITH o AS ({_offsets_sql('doc_lines')})
SELECT 'main' AS route, file_path, line_no, "offset", line, NULL::INTEGER AS length FROM o
UNION ALL
SELECT 'even', file_path, line_no, "offset", line, NULL::INTEGER FROM o WHERE "offset" % 2 = 0
UNION ALL
SELECT 'odd', file_path, line_no, "offset", NULL,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) AS INTEGER)
FROM o WHERE "offset" % 2 = 1
"""
