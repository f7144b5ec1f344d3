"""Declared schemas of the raw inputs and of the tables the jobs produce.

Inputs are always read with these schemas, never inferred, so a dirty
delivery cannot change a column type.
"""

from pyspark.sql import types as T

S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(),
                     T.DoubleType(), T.TimestampType(), T.BinaryType())


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw lines of the members of the corpus archives.
SEGMENT_LINES = struct(("archive", S), ("member", S), ("line_no", L), ("line", S))
TEXT_LINES = struct(("archive", S), ("member", S), ("line_no", L), ("line", S))
ARCHIVE_MEMBERS = struct(("archive", S), ("member", S), ("size_bytes", L),
                         ("modified", TS))
RECORDINGS = struct(("talk_id", S), ("archive", S), ("member", S), ("codec", S),
                    ("sample_rate", I), ("channels", I), ("n_frames", L),
                    ("size_bytes", L))
ASR_HYPOTHESES = struct(("segment_id", S), ("talk_id", S), ("model", S),
                        ("hypothesis", S), ("decoded_at", TS))
MT_OUTPUTS = struct(("segment_id", S), ("tgt_lang", S), ("system", S),
                    ("prediction", S), ("produced_at", TS))
TRAIN_LOG = struct(("run_id", L), ("system", S), ("epoch", I), ("train_loss", D),
                   ("valid_loss", D), ("bleu", D), ("chrf", D), ("meteor", D),
                   ("logged_at", TS))
TOKEN_SCORES = struct(("run_id", L), ("epoch", I), ("batch_no", L), ("seq_no", I),
                      ("pos", I), ("target", I),
                      ("scores", T.ArrayType(T.FloatType(), True)))
SUBWORD_VOCAB = struct(("lang", S), ("piece_id", I), ("piece", S),
                       ("score", T.FloatType()))

SHORT_TALK_SEGMENTS = struct(("segment_id", S), ("talk_id", S), ("split", S), ("start_time", D),
                             ("end_time", D), ("text_fr", S))
SHORT_TALK_AUDIO = struct(("talk_id", S), ("content", B))

INPUTS = {
    "segment_lines": SEGMENT_LINES,
    "text_lines": TEXT_LINES,
    "archive_members": ARCHIVE_MEMBERS,
    "recordings": RECORDINGS,
    "asr_hypotheses": ASR_HYPOTHESES,
    "mt_outputs": MT_OUTPUTS,
    "train_log": TRAIN_LOG,
    "token_scores": TOKEN_SCORES,
    "subword_vocab": SUBWORD_VOCAB,
    "short_talk_segments": SHORT_TALK_SEGMENTS,
    "short_talk_audio": SHORT_TALK_AUDIO,
}

# Produced tables.
MASTER_INDEX = struct(("split", S), ("segment_id", S), ("talk_id", S),
                      ("start_time", D), ("end_time", D), ("wav_path", S),
                      ("text_fr", S), ("text_en", S), ("text_es", S), ("text_pt", S))
MASTER_COLUMNS = [f.name for f in MASTER_INDEX.fields]
ASR_INDEX_COLUMNS = ["split", "segment_id", "talk_id", "start_time", "end_time",
                     "wav_path", "text_fr"]
RESULTS = struct(("segment_id", S), ("model", S), ("talk_id", S),
                 ("hypothesis", S), ("decoded_at", TS))
