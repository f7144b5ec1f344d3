"""Index jobs: segment parsing, alignment, master index and its derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import index as ix
from ..functions.text import WHITESPACE
from ..session import scratch_path
from ..sources.tables import Corpus
from ..sources.writers import replace_partitions, write_table

#: The folder name of an empty partition value.
HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"


def parse_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Typed segment rows of every segments member, numbered in file order."""
    return ix.parse_segments(Corpus(spark, folder).segment_lines)


def segment_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Segment lines that fail validation, with the reason."""
    return ix.segment_quarantine(Corpus(spark, folder).segment_lines)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive and reason, how many segment lines were quarantined: the
    check a delivery gets before its index is trusted."""
    q = ix.segment_quarantine(Corpus(spark, folder).segment_lines)
    return q.groupBy("archive", "reason").agg(F.count(F.lit(1)).alias("lines"))


def number_sentence_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped, numbered sentences with pair, split and language."""
    return ix.number_sentence_lines(Corpus(spark, folder).text_lines).drop("folder", "file")


def align_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Segment i of each folder with sentence line i of the pair's target file."""
    c = Corpus(spark, folder)
    return ix.align_sentences(c.segment_lines, c.text_lines)


def master(spark: SparkSession, folder: str, keep_delivery: bool = False) -> DataFrame:
    c = Corpus(spark, folder)
    return ix.master_index(c.segment_lines, c.text_lines, keep_delivery=keep_delivery)


def build_master_index(spark: SparkSession, folder: str) -> DataFrame:
    """The master segment index with aligned French and translated text."""
    return master(spark, folder)


def length_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per folder: segment count against sentence-line count and rows cut."""
    c = Corpus(spark, folder)
    return ix.length_mismatch_report(c.segment_lines, c.text_lines)


def duplicate_segment_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Segment ids repeated within a pair and split."""
    return ix.duplicate_segment_ids(Corpus(spark, folder).segment_lines)


def raw_dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: talks, segments and sentence lines per language file."""
    c = Corpus(spark, folder)
    return ix.raw_dataset_overview(c.segment_lines, c.text_lines)


def asr_index(spark: SparkSession, folder: str) -> DataFrame:
    """Recognition index: master rows with French text."""
    return ix.asr_index(master(spark, folder))


def bitext_long(spark: SparkSession, folder: str) -> DataFrame:
    """French–target sentence pairs of every language."""
    return ix.bitext_long(master(spark, folder))


def dataset_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per split volumes, hours and translation coverage."""
    return ix.dataset_stats(master(spark, folder))


def translation_volume_long(spark: SparkSession, folder: str) -> DataFrame:
    """dataset_stats counts as (split, series, n) rows for charting."""
    return ix.translation_volume_long(dataset_stats(spark, folder))


def audio_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Segments and hours to transcribe per split, plus a TOTAL row."""
    return ix.audio_volume(asr_index(spark, folder))


def list_text_members(spark: SparkSession, folder: str) -> DataFrame:
    """Archive members the indexer extracts (text and metadata only)."""
    return ix.list_text_members(Corpus(spark, folder).archive_members)


def recording_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per archive: listed recordings, bytes and header rows."""
    c = Corpus(spark, folder)
    return ix.recording_inventory(c.archive_members, c.recordings)


def head_segments(spark: SparkSession, folder: str, split: str = "valid",
                  n: int | None = 100) -> DataFrame:
    """The first n recognition-index rows of a split in segment_id order."""
    rows = asr_index(spark, folder).filter(F.col("split") == split)
    return rows if n is None else rows.orderBy("segment_id", "talk_id", "start_time", "end_time",
                                               "text_fr").limit(n)


def first_talk(spark: SparkSession, folder: str, split: str = "valid") -> DataFrame:
    """The talk of the first segment line of a split (smallest archive, seg_no)."""
    segs = ix.parse_segments(Corpus(spark, folder).segment_lines, ["fr-fr"])
    return (segs.filter(F.col("split") == split).groupBy("split")
            .agg(F.min_by("talk_id", F.struct("archive", "seg_no")).alias("talk_id")))


def sample_segments_for_listening(spark: SparkSession, folder: str, split: str = "valid",
                                  n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of n recognition-index rows of a split."""
    from ..operators.sampling import sample_n
    return sample_n(asr_index(spark, folder).filter(F.col("split") == split), n, seed)


def approx_distinct_talks(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct talks and segment ids per split."""
    segs = ix.parse_segments(Corpus(spark, folder).segment_lines, ["fr-fr"])
    return segs.groupBy("split").agg(
        F.approx_count_distinct("talk_id", rsd).alias("talks"),
        F.approx_count_distinct("segment_id", rsd).alias("segments"))


def reload_index_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The master index written as CSV (header, one folder per split) and
    read back with the declared schema and the missing-value tokens."""
    from ..schemas import MASTER_INDEX
    from ..sources.csv_index import read_index_csv, write_index_csv
    path = path or scratch_path(spark, "master-csv")
    write_index_csv(master(spark, folder), path)
    return read_index_csv(spark, path, MASTER_INDEX)


def store_deliveries(segment_lines: DataFrame, text_lines: DataFrame, out: str) -> None:
    """Store the master index, the recognition index, the bitext and the quarantined
    lines of all deliveries that these lines are of, each below ``out/<table>/delivery=<bNN>``.

    What was stored of these deliveries is replaced whole, also parts that they no
    longer have; other deliveries stay.  The index is built once, for all of them, in a
    scratch folder; a rerun after a stop replaces the same folders again.
    """
    spark = segment_lines.sparkSession
    built = scratch_path(spark, "deliveries")
    tables = {"master": ix.master_index(segment_lines, text_lines, keep_delivery=True),
              "quarantine": ix.segment_quarantine(segment_lines).withColumn("delivery", ix.delivery_of("archive"))}
    for name, rows in tables.items():
        write_table(rows, f"{built}/{name}", ["delivery"])

    def rows_of(name: str, delivery: str) -> DataFrame:
        stored = spark.read.schema(tables[name].schema).parquet(f"{built}/{name}")
        # An empty name is stored as null.
        return stored.filter(F.coalesce("delivery", F.lit("")) == delivery).drop("delivery")

    # One row for each delivery, of which there are as many as archive names.
    for (delivery,) in segment_lines.select(ix.delivery_of("archive")).distinct().collect():
        master, folder = rows_of("master", delivery), f"delivery={delivery or HIVE_NULL}"
        write_table(master, f"{out}/master/{folder}", ["split"])
        write_table(ix.asr_index(master), f"{out}/asr_index/{folder}", ["split"])
        write_table(ix.bitext_long(master), f"{out}/bitext/{folder}", ["lang"])
        write_table(rows_of("quarantine", delivery), f"{out}/quarantine/{folder}", ["archive"])


def build_index_job(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the master index, the recognition index (both by delivery and
    split), the bitext (by delivery and language) and the quarantined segment lines;
    rerunning for a delivery replaces all that was stored of it."""
    c = Corpus(spark, folder)
    store_deliveries(c.segment_lines, c.text_lines, out)
    return spark.read.parquet(f"{out}/master")


def write_member_lists(spark: SparkSession, folder: str, out: str) -> None:
    """The list of the members to extract, one folder ``out/archive=<name>`` for each archive."""
    replace_partitions(list_text_members(spark, folder), out, ["archive"])


def upsert_master_index(spark: SparkSession, folder: str, delivery: str | None = None) -> DataFrame:
    """The index of all other deliveries merged with a newly built delivery
    (by default the last one): rows of that delivery are replaced, never added."""
    c = Corpus(spark, folder)
    if delivery is None:
        delivery = c.segment_lines.select(F.max(ix.delivery_of("archive"))).first()[0] or ""
    of_delivery = ix.delivery_of("archive") == delivery
    existing = ix.master_index(c.segment_lines.filter(~of_delivery), c.text_lines.filter(~of_delivery),
                               keep_delivery=True)
    batch = ix.master_index(c.segment_lines.filter(of_delivery), c.text_lines.filter(of_delivery),
                            keep_delivery=True)
    merged = existing.filter(F.col("delivery") != delivery).unionByName(batch)
    return merged.drop("delivery")


def upsert_delivery_job(spark: SparkSession, folder: str, out: str, delivery: str) -> None:
    """Rebuild one delivery into the tables stored at ``out``: its rows are replaced
    as a whole in the master index and in all that is derived from it."""
    c = Corpus(spark, folder)
    of_delivery = ix.delivery_of("archive") == delivery
    store_deliveries(c.segment_lines.filter(of_delivery), c.text_lines.filter(of_delivery), out)


def stored_parts(spark: SparkSession, out: str) -> DataFrame:
    """All rows of the stored recognition index (part ``fr``) and bitext (part: the
    language), as (split, part, row): the row's columns as one struct."""
    names = [*ix.ASR_INDEX_COLUMNS, "delivery"]
    asr = spark.read.schema(T.StructType([T.StructField(n, T.DoubleType() if n.endswith("_time") else T.StringType()) for n in names])).parquet(f"{out}/asr_index")
    bitext = spark.read.schema("split string, segment_id string, text_src string, text_tgt string, lang string, delivery string").parquet(f"{out}/bitext")
    heard = F.struct(*[F.col(c).cast("string") for c in ("segment_id", "talk_id", "start_time", "end_time", "wav_path", "text_fr")])
    pairs = F.struct("segment_id", F.lit(None).cast("string"), F.lit(None).cast("string"), F.lit(None).cast("string"), "text_src", "text_tgt")
    row = "struct<segment_id: string, talk_id: string, start_time: string, end_time: string, source: string, text: string>"
    return asr.select("split", F.lit("fr").alias("part"), heard.cast(row).alias("row")).unionByName(
        bitext.select("split", F.col("lang").alias("part"), pairs.cast(row).alias("row")))


def redeliver(segment_lines: DataFrame, text_lines: DataFrame, out: str) -> DataFrame:
    """Take in corrected deliveries and report what changed in the stored tables.

    One row (split, part, kept, added, removed) for each split and part of the recognition
    index (``fr``) and the bitext (its languages): how many different rows are there before and after,
    only after, and only before.  The report is stored at ``out/changes``.
    """
    spark = segment_lines.sparkSession
    before = scratch_path(spark, "before")
    write_table(stored_parts(spark, out), before)
    store_deliveries(segment_lines, text_lines, out)
    both = spark.read.parquet(before).withColumn("old", F.lit(True)).unionByName(stored_parts(spark, out).withColumn("old", F.lit(False)))
    rows = both.groupBy("split", "part", "row").agg(F.max("old").alias("was"), F.max(~F.col("old")).alias("is"))
    report = rows.groupBy("split", "part").agg(F.count_if(F.col("was") & F.col("is")).alias("kept"), F.count_if(~F.col("was")).alias("added"), F.count_if(~F.col("is")).alias("removed"))
    write_table(report, f"{out}/changes")
    return spark.read.schema(report.schema).parquet(f"{out}/changes")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered as views under their
# own names.  It restates what the jobs above return, independently of the
# Spark plans, and the tests compare both on real tables.

def _re2_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


_WS = _re2_class(WHITESPACE)
_TIME = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

# Parsed segment rows (non-blank lines, numbered per member) and stripped
# sentence lines, shared by the statements below.
LINES_SQL_CTE = f"""
seg_raw AS (
  SELECT archive, member, line_no, line,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS stripped,
         split_part(member, '/', 1) AS pair, split_part(member, '/', 3) AS split_dir,
         regexp_extract(member, '^(.*)/[^/]*$', 1) AS folder
  FROM segment_lines),
seg_num AS (
  SELECT *, CASE WHEN split_dir = 'dev' THEN 'valid' ELSE split_dir END AS split,
         CAST(row_number() OVER (PARTITION BY archive, member ORDER BY line_no) - 1 AS BIGINT) AS seg_no,
         regexp_split_to_array(stripped, '{_WS}+') AS f
  FROM seg_raw WHERE stripped <> ''),
segs AS (
  SELECT archive, member, line_no, line, stripped, pair, split, split_dir, folder, seg_no,
         len(f) AS n_fields, f[1] AS segment_id, f[2] AS talk_id,
         CASE WHEN regexp_full_match(f[3], '{_TIME}') THEN CAST(f[3] AS DOUBLE) END AS start_time,
         CASE WHEN regexp_full_match(f[4], '{_TIME}') THEN CAST(f[4] AS DOUBLE) END AS end_time
  FROM seg_num),
sents AS (
  SELECT archive, split_part(member, '/', 1) AS pair,
         CASE WHEN split_part(member, '/', 3) = 'dev' THEN 'valid' ELSE split_part(member, '/', 3) END AS split,
         split_part(member, '/', 3) AS split_dir,
         string_split(member, '.')[-1] AS lang, line_no,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS text,
         regexp_extract(member, '^(.*)/[^/]*$', 1) AS folder,
         string_split(member, '/')[-1] AS file
  FROM text_lines),
aligned AS (
  SELECT s.archive, s.pair, s.split, t.lang, s.seg_no, s.segment_id, nullif(t.text, '') AS text
  FROM segs s JOIN sents t
    ON s.archive = t.archive AND s.folder = t.folder AND s.seg_no = t.line_no
   AND t.file = s.split_dir || '.' || string_split(s.pair, '-')[-1]),
master AS (
  SELECT b.split, b.segment_id, b.talk_id, b.start_time, b.end_time,
         'data/temp/fr-fr/data/' || b.split_dir || '/wav/' || b.talk_id || '.flac' AS wav_path,
         fr.text AS text_fr, en.text AS text_en, es.text AS text_es, pt.text AS text_pt
  FROM segs b
  LEFT JOIN (SELECT split, segment_id, text FROM aligned WHERE pair = 'fr-fr') fr USING (split, segment_id)
  LEFT JOIN (SELECT split, segment_id, text FROM aligned WHERE pair = 'fr-en') en USING (split, segment_id)
  LEFT JOIN (SELECT split, segment_id, text FROM aligned WHERE pair = 'fr-es') es USING (split, segment_id)
  LEFT JOIN (SELECT split, segment_id, text FROM aligned WHERE pair = 'fr-pt') pt USING (split, segment_id)
  WHERE b.pair = 'fr-fr'),
asr AS (
  SELECT split, segment_id, talk_id, start_time, end_time, wav_path, text_fr FROM master
  WHERE text_fr IS NOT NULL),
bitext AS (
  SELECT split, lang, segment_id, text_fr AS text_src, text_tgt FROM (
    SELECT split, 'en' AS lang, segment_id, text_fr, text_en AS text_tgt FROM master
    UNION ALL SELECT split, 'es', segment_id, text_fr, text_es FROM master
    UNION ALL SELECT split, 'pt', segment_id, text_fr, text_pt FROM master)
  WHERE text_fr IS NOT NULL AND text_tgt IS NOT NULL)"""

LIST_TEXT_MEMBERS_SQL = """
SELECT archive, member, size_bytes FROM archive_members
WHERE member LIKE '%segments%' OR suffix(member, '.yaml') OR suffix(member, '.fr') OR suffix(member, '.en')
   OR suffix(member, '.es') OR suffix(member, '.pt') OR suffix(member, '.txt')"""

PARSE_SEGMENTS_SQL = f"""WITH {LINES_SQL_CTE}
SELECT archive, pair, split, split_dir, seg_no, segment_id, talk_id, start_time, end_time FROM segs"""

SEGMENT_QUARANTINE_SQL = f"""WITH {LINES_SQL_CTE},
checked AS (
  SELECT *, lag(stripped) OVER (PARTITION BY archive, member ORDER BY seg_no) AS prev FROM segs)
SELECT archive, member, line_no,
       CASE WHEN n_fields < 4 THEN 'fields'
            WHEN start_time IS NULL OR end_time IS NULL THEN 'time'
            WHEN end_time < start_time THEN 'order'
            WHEN stripped = prev THEN 'repeat' END AS reason, line
FROM checked
WHERE n_fields < 4 OR start_time IS NULL OR end_time IS NULL OR end_time < start_time
   OR stripped = prev"""

NUMBER_SENTENCE_LINES_SQL = f"""WITH {LINES_SQL_CTE}
SELECT archive, pair, split, split_dir, lang, line_no, text FROM sents"""

ALIGN_SENTENCES_SQL = f"""WITH {LINES_SQL_CTE}
SELECT archive, pair, split, lang, seg_no, segment_id, text FROM aligned"""

BUILD_MASTER_INDEX_SQL = f"""WITH {LINES_SQL_CTE}
SELECT * FROM master"""

ASR_INDEX_SQL = f"""WITH {LINES_SQL_CTE}
SELECT * FROM asr"""

BITEXT_LONG_SQL = f"""WITH {LINES_SQL_CTE}
SELECT * FROM bitext"""

LENGTH_MISMATCH_REPORT_SQL = f"""WITH {LINES_SQL_CTE},
s AS (SELECT archive, pair, split_dir, count(*) AS n FROM seg_raw WHERE stripped <> ''
      GROUP BY ALL),
s0 AS (SELECT DISTINCT archive, pair, split_dir FROM seg_raw),
l AS (SELECT archive, pair, split_dir, count(*) AS n FROM sents
      WHERE file = split_dir || '.' || string_split(pair, '-')[-1] GROUP BY ALL),
k AS (SELECT archive, pair, split_dir FROM s0 UNION SELECT archive, pair, split_dir FROM l)
SELECT k.archive, k.pair, k.split_dir, CAST(coalesce(s.n, 0) AS BIGINT) AS n_segments,
       CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines,
       CAST(least(coalesce(s.n, 0), coalesce(l.n, 0)) AS BIGINT) AS aligned,
       CAST(abs(coalesce(s.n, 0) - coalesce(l.n, 0)) AS BIGINT) AS cut
FROM k LEFT JOIN s USING (archive, pair, split_dir) LEFT JOIN l USING (archive, pair, split_dir)"""

DUPLICATE_SEGMENT_IDS_SQL = f"""WITH {LINES_SQL_CTE}
SELECT pair, split, segment_id, count(*) AS n FROM segs GROUP BY ALL HAVING count(*) > 1"""

RAW_DATASET_OVERVIEW_SQL = f"""WITH {LINES_SQL_CTE},
fr AS (SELECT split, count(DISTINCT talk_id) AS talks, count(*) AS segments FROM segs
       WHERE pair = 'fr-fr' GROUP BY split),
l AS (SELECT split, lang, count(*) AS n FROM sents
      WHERE pair IN ('fr-fr', 'fr-en', 'fr-es', 'fr-pt')
        AND file = split_dir || '.' || string_split(pair, '-')[-1] GROUP BY ALL)
SELECT split, talks, segments,
       CAST(coalesce((SELECT n FROM l WHERE l.split = fr.split AND lang = 'fr'), 0) AS BIGINT) AS lines_fr,
       CAST(coalesce((SELECT n FROM l WHERE l.split = fr.split AND lang = 'en'), 0) AS BIGINT) AS lines_en,
       CAST(coalesce((SELECT n FROM l WHERE l.split = fr.split AND lang = 'es'), 0) AS BIGINT) AS lines_es,
       CAST(coalesce((SELECT n FROM l WHERE l.split = fr.split AND lang = 'pt'), 0) AS BIGINT) AS lines_pt
FROM fr"""

# Durations are summed as exact decimals; report values are rounded half up
# on integers (nanoseconds) so that both engines decide ties alike.
DATASET_STATS_SQL = f"""WITH {LINES_SQL_CTE},
g AS (
  SELECT split, count(DISTINCT talk_id) AS talks, count(text_fr) AS segments_fr,
         CAST(sum(CAST(end_time AS DECIMAL(30,9)) - CAST(start_time AS DECIMAL(30,9))) * 1000000000 AS HUGEINT) AS ns,
         count(CAST(end_time AS DECIMAL(30,9)) - CAST(start_time AS DECIMAL(30,9))) AS n,
         count(text_en) AS pairs_en, count(text_es) AS pairs_es, count(text_pt) AS pairs_pt
  FROM master GROUP BY split)
SELECT split, talks, segments_fr,
       CASE WHEN n > 0 THEN CAST((ns * 200 + 3600000000000) // 7200000000000 AS DOUBLE) / 100 ELSE 0.0 END AS hours,
       CASE WHEN n > 0 THEN CAST((ns * 200 + n * 1000000000) // (n * 2000000000) AS DOUBLE) / 100 ELSE 0.0 END
         AS mean_seconds,
       pairs_en, CASE WHEN segments_fr > 0 THEN CAST((pairs_en * 20000 + segments_fr) // (2 * segments_fr) AS DOUBLE) / 100 ELSE 0.0 END AS pct_en,
       pairs_es, CASE WHEN segments_fr > 0 THEN CAST((pairs_es * 20000 + segments_fr) // (2 * segments_fr) AS DOUBLE) / 100 ELSE 0.0 END AS pct_es,
       pairs_pt, CASE WHEN segments_fr > 0 THEN CAST((pairs_pt * 20000 + segments_fr) // (2 * segments_fr) AS DOUBLE) / 100 ELSE 0.0 END AS pct_pt
FROM g"""

AUDIO_VOLUME_SQL = f"""WITH {LINES_SQL_CTE}
SELECT CASE WHEN grouping(split) = 1 THEN 'TOTAL' ELSE upper(split) END AS label,
       count(*) AS segments,
       coalesce(CAST(sum(CAST(end_time AS DECIMAL(30,9)) - CAST(start_time AS DECIMAL(30,9))) AS DOUBLE), 0) / 3600
         AS hours
FROM asr GROUP BY ROLLUP (split)"""

FIRST_TALK_SQL = f"""WITH {LINES_SQL_CTE}
SELECT split, arg_min(talk_id, (archive, seg_no)) AS talk_id FROM segs
WHERE pair = 'fr-fr' AND split = 'valid' GROUP BY split"""

RECORDING_INVENTORY_SQL = """
WITH flac AS (SELECT * FROM archive_members WHERE suffix(member, '.flac'))
SELECT archive, count(*) AS n_recordings, CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST((SELECT count(*) FROM recordings r WHERE r.archive = f.archive
              AND r.member IN (SELECT member FROM flac f2 WHERE f2.archive = f.archive)) AS BIGINT) AS n_headers
FROM flac f GROUP BY archive"""

QUARANTINE_SUMMARY_SQL = f"""WITH q AS ({SEGMENT_QUARANTINE_SQL})
SELECT archive, reason, count(*) AS lines FROM q GROUP BY ALL"""
