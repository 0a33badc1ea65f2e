"""End-to-end tests for the jobs and the pipeline, from an input directory to their results."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer
from tests.llm.corpora import documents, read_rows, split
from tests.support.sessions import in_background
from tests.support.tables import assert_same_rows, collect_sorted_tuples
from viewledger import cli
from viewledger.jobs import discover_jobs
from viewledger.llm import queries, queries_sql
from viewledger.llm.encoding import read_tokenizer_definition
from viewledger.llm.tables import read_table

JOBS = (
    "toxicity_scores source_mix quality_scores quality_verdicts exact_duplicates shuffled_shards packed_pieces "
    "declared_licenses"
).split()


@pytest.fixture(scope="module")
def results(spark, medium):
    with in_background(
        lambda name: getattr(queries, name)(spark, medium).toArrow(), zip(JOBS)
    ) as futures:
        yield lambda name: futures[name,].result()


@pytest.fixture(scope="module")
def texts(medium) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in read_rows(medium, "documents")}


def test_exact_duplicates_match_reference_sql(results, medium):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(medium, "documents.parquet"))
        )
        assert_same_rows(
            results("exact_duplicates"),
            pa.table(connection.sql(queries_sql.EXACT_DUPLICATES)),
        )


def test_standard_policy_keeps_high_quality_texts_that_pass_base_filters(
    results, medium
):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(medium, "labels")}
    verdicts = [
        row
        for row in results("quality_verdicts").to_pylist()
        if row["doc_id"] in labels
    ]
    assert not any(row["kept"] for row in verdicts if row["base_failed"])
    assert (
        np.mean(
            [
                row["kept"] == labels[row["doc_id"]]
                for row in verdicts
                if not row["base_failed"]
            ]
        )
        > 0.95
    )


def test_source_mix_is_within_tolerance_of_each_target(results, texts):
    rows = results("source_mix").to_pylist()
    sampled_words = Counter()
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split(text)) for doc_id, text in texts.items()
    }
    for row in rows:
        assert (
            row["taken"] in (0, row["size"], 2 * row["size"])
            and row["target"] <= 2 * row["source_size"]
        )
        sampled_words[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_words) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.1)
        for (_, target), word_count in sampled_words.items()
    )


def test_source_mix_reports_duplicate_rows_separately(spark, tmp_path):
    rows = [(1, "two words", "a")] * 2 + [(None, "two words", "b")] * 2
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_tuples(
        queries.source_mix(spark, str(tmp_path)), "doc_id", "size", "taken"
    )
    assert actual == [(None, 2, 2)] * 2 + [(1, 2, 4)] * 2


@pytest.mark.parametrize(
    ("job", "label"), [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
def test_classifiers_meet_balanced_accuracy_threshold_on_held_out_rows(
    results, medium, texts, job, label
):
    labels = {row["doc_id"]: row[label] for row in read_rows(medium, "labels")}
    rows = results(job).to_pylist()
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: crc32(b"%d" % n) % 5 == 0 for n in texts
    }
    held_out = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    recalls = [
        np.mean([predicted == cls for actual, predicted in held_out if actual == cls])
        for cls in (0, 1)
    ]
    assert np.mean(recalls) > 0.8


def test_held_out_labels_do_not_leak_into_scores(spark, results, medium, tmp_path):
    original_labels = read_rows(medium, "labels")
    labels = [
        row | {"quality": 1} if crc32(b"%d" % row["doc_id"]) % 5 == 0 else row
        for row in original_labels
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(Path(medium, "documents.parquet"))
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)).toArrow(),
        results("quality_scores"),
    )


def test_shard_files_contain_every_document(results, texts):
    actual = {
        row["doc_id"]: (row["size"], row["text_crc32"])
        for row in results("shuffled_shards").to_pylist()
    }
    assert actual == {
        doc_id: (len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    }


def test_piece_checksums_match_tokenizer_output(results, texts):
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    pieces = results("packed_pieces").to_pylist()
    assert all(
        row["ids_crc32"]
        == crc32(token_ids[row["doc_id"]][row["start"] :][: row["length"]])
        for row in pieces
    )
    num_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row["length"] for row in pieces)
        == num_tokens
        > 0.99 * 4096 * len({row["sequence_id"] for row in pieces})
    )


def test_detects_declared_licenses(results, texts):
    mit_doc_ids = {
        row["doc_id"]
        for row in results("declared_licenses").to_pylist()
        if "MIT" in row["licenses"]
    }
    assert mit_doc_ids == {
        doc_id for doc_id, text in texts.items() if "under the MIT License" in text
    }


def test_chat_digests_match_input_digests(spark, medium):
    transcripts = defaultdict(str)
    loss_texts = defaultdict(str)
    for row in sorted(read_rows(medium, "conversations"), key=lambda row: row["turn"]):
        transcripts[row["conv_id"]] += f"{row['role']}\n{row['text']}\n"
        loss_texts[row["conv_id"]] += row["text"] * (row["role"] == "assistant")
    digests_df = queries.chat_digests(read_table(spark, medium, "conversations"))
    expected = [
        (
            key,
            *(
                sha256(text[key].encode()).hexdigest()
                for text in (transcripts, loss_texts)
            ),
        )
        for key in sorted(transcripts)
    ]
    assert (
        collect_sorted_tuples(digests_df, "conv_id", "turns_sha256", "loss_sha256")
        == expected
    )


def test_cli_runs_corpus_job(spark, small, target):
    cli.main(
        ["chat_examples", "--source", small, "--output", target],
        spark,
        discover_jobs([queries]),
    )
    assert spark.read.parquet(target).first().text.startswith("<|im_start|>")
