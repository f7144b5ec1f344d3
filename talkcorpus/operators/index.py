"""Segment index: parse segment lists, number sentence files, align them by
position and join the French text and its translations into one master index.

Layout of a delivery: ``<pair>/data/<split_dir>/txt/segments`` (one segment
per line: ``segment_id talk_id start end``) and
``<pair>/data/<split_dir>/txt/<split_dir>.<lang>`` (line *i* is the sentence
of segment line *i*).  Pairs are ``fr-fr`` (French text) and ``fr-<lang>``
(translations); a validation folder may be named ``dev``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import exact_seconds, ratio_half_up, round_half_up
from ..functions.text import WS_CLASS, py_strip, strip_or_null
from ..schemas import ASR_INDEX_COLUMNS, MASTER_COLUMNS
from .ordering import number_in_blocks

LANGS = ("fr", "en", "es", "pt")
TARGET_LANGS = ("en", "es", "pt")
BLOCK_ROWS = 1 << 16
DECIMAL_TIME = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def pair_of(member) -> Column:
    return F.element_at(F.split(F.col(member) if isinstance(member, str) else member, "/"), 1)


def split_dir_of(member) -> Column:
    return F.element_at(F.split(F.col(member) if isinstance(member, str) else member, "/"), 3)


def file_of(member) -> Column:
    return F.substring_index(F.col(member) if isinstance(member, str) else member, "/", -1)


def folder_of(member) -> Column:
    return F.regexp_extract(F.col(member) if isinstance(member, str) else member, r"^(.*)/[^/]*$", 1)


def canonical_split(split_dir) -> Column:
    c = F.col(split_dir) if isinstance(split_dir, str) else split_dir
    return F.when(c == "dev", F.lit("valid")).otherwise(c)


def target_lang(pair) -> Column:
    return F.substring_index(F.col(pair) if isinstance(pair, str) else pair, "-", -1)


def delivery_of(archive) -> Column:
    """The ``bNN`` delivery tag of an archive name (empty when absent)."""
    return F.regexp_extract(F.col(archive) if isinstance(archive, str) else archive, r"_(b[0-9]+)_", 1)


def parse_time(field: Column) -> Column:
    """A double when the field is a decimal number with '.' as mark, else null."""
    return F.when(field.rlike(DECIMAL_TIME), field.try_cast("double"))


def for_pairs(df: DataFrame, pairs: Sequence[str] | None) -> DataFrame:
    """Keep the members of the given pairs; a prefix test the scan can push down."""
    if not pairs:
        return df
    cond = None
    for p in pairs:
        c = F.col("member").startswith(p + "/")
        cond = c if cond is None else (cond | c)
    return df.filter(cond)


def segment_rows(segment_lines: DataFrame, pairs: Sequence[str] | None = None,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every non-blank segment line, numbered ``seg_no`` 0,1,2… per member in
    line order, with its fields; keeps the raw and stripped line for checks."""
    lines = for_pairs(segment_lines, pairs).withColumn("stripped", py_strip("line"))
    lines = lines.filter(F.col("stripped") != "")
    numbered = number_in_blocks(lines, ["archive", "member"], ["line_no"],
                                F.floor(F.col("line_no") / block_rows), out="seg_no")
    fields = F.split(F.col("stripped"), WS_CLASS + "+")
    return numbered.select(
        "archive", "member", "line_no", "line", "stripped",
        pair_of("member").alias("pair"),
        canonical_split(split_dir_of("member")).alias("split"),
        split_dir_of("member").alias("split_dir"),
        "seg_no",
        F.size(fields).alias("n_fields"),
        F.get(fields, 0).alias("segment_id"),
        F.get(fields, 1).alias("talk_id"),
        F.get(fields, 2).alias("start_field"),
        F.get(fields, 3).alias("end_field"),
    ).withColumn("start_time", parse_time(F.col("start_field"))) \
     .withColumn("end_time", parse_time(F.col("end_field")))


SEGMENT_COLUMNS = ["archive", "pair", "split", "split_dir", "seg_no", "segment_id",
                   "talk_id", "start_time", "end_time"]


def parse_segments(segment_lines: DataFrame, pairs: Sequence[str] | None = None) -> DataFrame:
    """Typed segment rows, one per non-blank line, numbered in file order."""
    return segment_rows(segment_lines, pairs).select(*SEGMENT_COLUMNS)


def segment_quarantine(segment_lines: DataFrame) -> DataFrame:
    """Non-blank segment lines that fail validation, with the first reason:
    'fields' (< 4 fields), 'time' (a time is not a decimal with '.'),
    'order' (end before start), 'repeat' (same as the previous non-blank line)."""
    rows = segment_rows(segment_lines)
    prev = rows.select("archive", "member", (F.col("seg_no") + 1).alias("seg_no"),
                       F.col("stripped").alias("prev_stripped"))
    rows = rows.join(prev, ["archive", "member", "seg_no"], "left")
    reason = (F.when(F.col("n_fields") < 4, F.lit("fields"))
               .when(F.col("start_time").isNull() | F.col("end_time").isNull(), F.lit("time"))
               .when(F.col("end_time") < F.col("start_time"), F.lit("order"))
               .when(F.col("stripped") == F.col("prev_stripped"), F.lit("repeat")))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                .select("archive", "member", "line_no", "reason", "line"))


def duplicate_segment_ids(segment_lines: DataFrame) -> DataFrame:
    """Segment ids seen more than once per pair and split, over all archives."""
    return (parse_segments(segment_lines).groupBy("pair", "split", "segment_id")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))


def number_sentence_lines(text_lines: DataFrame, pairs: Sequence[str] | None = None) -> DataFrame:
    """Stripped sentences with pair, split and language; blank lines kept."""
    return for_pairs(text_lines, pairs).select(
        "archive", pair_of("member").alias("pair"),
        canonical_split(split_dir_of("member")).alias("split"),
        split_dir_of("member").alias("split_dir"),
        F.substring_index("member", ".", -1).alias("lang"),
        "line_no", py_strip("line").alias("text"),
        folder_of("member").alias("folder"), file_of("member").alias("file"))


def target_sentences(text_lines: DataFrame, pairs: Sequence[str] | None = None) -> DataFrame:
    """Sentence lines of each pair's own target file ``<split_dir>.<target>``."""
    s = number_sentence_lines(text_lines, pairs)
    return s.filter(F.col("file") == F.concat(F.col("split_dir"), F.lit("."), target_lang("pair")))


def align_sentences(segment_lines: DataFrame, text_lines: DataFrame,
                    pairs: Sequence[str] | None = None) -> DataFrame:
    """The i-th segment of a folder with its i-th sentence line; an inner join
    on the position, so the longer side is cut and missing files give nothing."""
    segs = segment_rows(segment_lines, pairs).select(
        "archive", folder_of("member").alias("folder"), "pair", "split", "seg_no", "segment_id")
    sents = target_sentences(text_lines, pairs).select(
        "archive", "folder", "lang", F.col("line_no").alias("seg_no"), "text")
    return (segs.join(sents, ["archive", "folder", "seg_no"])
                .select("archive", "pair", "split", "lang", "seg_no", "segment_id",
                        strip_or_null("text").alias("text")))


def master_index(segment_lines: DataFrame, text_lines: DataFrame,
                 langs: Sequence[str] = LANGS, keep_delivery: bool = False) -> DataFrame:
    """French segments with times and audio path, left-joined on
    (split, segment_id) to the aligned text of each pair fr-<lang>.

    All joins share one key, so the base is shuffled once and every
    language side is read with a pushed-down prefix filter on its pair.
    """
    base = segment_rows(segment_lines, ["fr-fr"]).select(
        "split", "segment_id", "talk_id", "start_time", "end_time",
        F.concat(F.lit("data/temp/fr-fr/data/"), F.col("split_dir"), F.lit("/wav/"),
                 F.col("talk_id"), F.lit(".flac")).alias("wav_path"),
        delivery_of("archive").alias("delivery"))
    out = base
    for lang in LANGS:
        if lang in langs:
            side = align_sentences(segment_lines, text_lines, [f"fr-{lang}"]).select(
                "split", "segment_id", F.col("text").alias(f"text_{lang}"))
            out = out.join(side, ["split", "segment_id"], "left")
        else:
            out = out.withColumn(f"text_{lang}", F.lit(None).cast("string"))
    cols = MASTER_COLUMNS + (["delivery"] if keep_delivery else [])
    return out.select(*cols)


def asr_index(master: DataFrame) -> DataFrame:
    """Master rows with French text, the six recognition columns plus split."""
    return master.filter(F.col("text_fr").isNotNull()).select(*ASR_INDEX_COLUMNS)


def bitext_long(master: DataFrame, langs: Sequence[str] = TARGET_LANGS) -> DataFrame:
    """French–target pairs of every language as one long table."""
    stack = ", ".join(f"'{l}', text_{l}" for l in langs)
    return (master.filter(F.col("text_fr").isNotNull())
            .select("split", "segment_id", "text_fr",
                    F.expr(f"stack({len(langs)}, {stack}) as (lang, text_tgt)"))
            .filter(F.col("text_tgt").isNotNull())
            .select("split", "lang", "segment_id", F.col("text_fr").alias("text_src"), "text_tgt"))


def length_mismatch_report(segment_lines: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Per archive, pair and folder: segment lines against sentence lines."""
    seg = (segment_lines.select("archive", pair_of("member").alias("pair"),
                                split_dir_of("member").alias("split_dir"),
                                (py_strip("line") != "").cast("long").alias("nb"))
           .groupBy("archive", "pair", "split_dir").agg(F.sum("nb").alias("n_segments")))
    txt = (target_sentences(text_lines).groupBy("archive", "pair", "split_dir")
           .agg(F.count(F.lit(1)).alias("n_lines")))
    j = seg.join(txt, ["archive", "pair", "split_dir"], "full")
    n_s, n_l = F.coalesce("n_segments", F.lit(0)), F.coalesce("n_lines", F.lit(0))
    return j.select("archive", "pair", "split_dir", n_s.cast("long").alias("n_segments"),
                    n_l.cast("long").alias("n_lines"), F.least(n_s, n_l).cast("long").alias("aligned"),
                    F.abs(n_s - n_l).cast("long").alias("cut"))


def raw_dataset_overview(segment_lines: DataFrame, text_lines: DataFrame) -> DataFrame:
    """Per split: distinct talks and segments in French, lines of each language file."""
    fr = (parse_segments(segment_lines, ["fr-fr"]).groupBy("split")
          .agg(F.countDistinct("talk_id").alias("talks"), F.count(F.lit(1)).alias("segments")))
    pairs = [f"fr-{l}" for l in LANGS]
    lines = (target_sentences(text_lines, pairs).groupBy("split").pivot("lang", list(LANGS))
             .agg(F.count(F.lit(1))))
    out = fr.join(lines, "split", "left")
    return out.select("split", "talks", "segments",
                      *[F.coalesce(F.col(l), F.lit(0)).cast("long").alias(f"lines_{l}") for l in LANGS])


def duration_seconds() -> Column:
    """end − start as an exact decimal; null when a time is missing."""
    return exact_seconds("end_time") - exact_seconds("start_time")


def dataset_stats(master: DataFrame, langs: Sequence[str] = TARGET_LANGS) -> DataFrame:
    """Per split: talks, French segments, hours and mean segment seconds (2 dp,
    half up), pairs per language and their percentage of French (2 dp)."""
    aggs = [F.countDistinct("talk_id").alias("talks"), F.count("text_fr").alias("segments_fr"),
            F.sum(duration_seconds()).alias("_secs"), F.count(duration_seconds()).alias("_n")]
    aggs += [F.count(f"text_{l}").alias(f"pairs_{l}") for l in langs]
    g = master.groupBy("split").agg(*aggs)
    cols = [F.col("split"), F.col("talks"), F.col("segments_fr"),
            F.when(F.col("_n") > 0, round_half_up(F.col("_secs") / 3600, 2)).otherwise(0.0).alias("hours"),
            F.when(F.col("_n") > 0, round_half_up(F.col("_secs") / F.col("_n"), 2)).otherwise(0.0)
             .alias("mean_seconds")]
    for l in langs:
        cols += [F.col(f"pairs_{l}"), ratio_half_up(f"pairs_{l}", "segments_fr", 2, 100).alias(f"pct_{l}")]
    return g.select(*cols)


def translation_volume_long(stats: DataFrame, langs: Sequence[str] = TARGET_LANGS) -> DataFrame:
    series = ["segments_fr"] + [f"pairs_{l}" for l in langs]
    stack = ", ".join(f"'{s}', cast({s} as bigint)" for s in series)
    return stats.select("split", F.expr(f"stack({len(series)}, {stack}) as (series, n)"))


def audio_volume(asr: DataFrame) -> DataFrame:
    """Segments and unrounded audio hours per split (upper-case label) plus TOTAL."""
    g = asr.rollup("split").agg(F.count(F.lit(1)).alias("segments"),
                                F.sum(duration_seconds()).alias("_secs"),
                                F.grouping("split").alias("_total"))
    return g.select(F.when(F.col("_total") == 1, F.lit("TOTAL")).otherwise(F.upper("split")).alias("label"),
                    "segments", (F.coalesce(F.col("_secs"), F.lit(0)).cast("double") / 3600).alias("hours"))


def list_text_members(archive_members: DataFrame) -> DataFrame:
    """Listing rows the indexer extracts: text and metadata, never recordings."""
    from ..sources.archives import text_member
    return archive_members.filter(text_member(F.col("member"))).select("archive", "member", "size_bytes")


def recording_inventory(archive_members: DataFrame, recordings: DataFrame) -> DataFrame:
    """Per archive: listed recordings, their bytes and how many have a header row."""
    flac = archive_members.filter(F.col("member").endswith(".flac"))
    inv = flac.groupBy("archive").agg(F.count(F.lit(1)).alias("n_recordings"),
                                      F.sum("size_bytes").alias("bytes"))
    headers = (recordings.join(flac.select("archive", "member").distinct(), ["archive", "member"], "left_semi")
               .groupBy("archive").agg(F.count(F.lit(1)).alias("n_headers")))
    return inv.join(headers, "archive", "left").select(
        "archive", "n_recordings", F.col("bytes").cast("long").alias("bytes"),
        F.coalesce("n_headers", F.lit(0)).cast("long").alias("n_headers"))
