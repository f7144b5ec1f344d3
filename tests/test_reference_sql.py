"""Every job that has reference SQL gives the same rows as that SQL, on the
sf0.01 tables and on the small table copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from talkcorpus.plans import index as pix

from .reference_sql import compare, duck

CASES = {
    "list_text_members": (pix.list_text_members, pix.LIST_TEXT_MEMBERS_SQL),
    "parse_segments": (pix.parse_segments, pix.PARSE_SEGMENTS_SQL),
    "segment_quarantine": (pix.segment_quarantine, pix.SEGMENT_QUARANTINE_SQL),
    "quarantine_summary": (pix.quarantine_summary, pix.QUARANTINE_SUMMARY_SQL),
    "number_sentence_lines": (pix.number_sentence_lines, pix.NUMBER_SENTENCE_LINES_SQL),
    "align_sentences": (pix.align_sentences, pix.ALIGN_SENTENCES_SQL),
    "build_master_index": (pix.build_master_index, pix.BUILD_MASTER_INDEX_SQL),
    "asr_index": (pix.asr_index, pix.ASR_INDEX_SQL),
    "bitext_long": (pix.bitext_long, pix.BITEXT_LONG_SQL),
    "length_mismatch_report": (pix.length_mismatch_report, pix.LENGTH_MISMATCH_REPORT_SQL),
    "duplicate_segment_ids": (pix.duplicate_segment_ids, pix.DUPLICATE_SEGMENT_IDS_SQL),
    "raw_dataset_overview": (pix.raw_dataset_overview, pix.RAW_DATASET_OVERVIEW_SQL),
    "dataset_stats": (pix.dataset_stats, pix.DATASET_STATS_SQL),
    "audio_volume": (pix.audio_volume, pix.AUDIO_VOLUME_SQL),
    "first_talk": (pix.first_talk, pix.FIRST_TALK_SQL),
    "recording_inventory": (pix.recording_inventory, pix.RECORDING_INVENTORY_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, folder, con, name):
    job, sql = CASES[name]
    compare(job(spark, folder), con, sql)
