"""Tests for license detection. The documents are synthetic; only the license notice text is real."""

from __future__ import annotations

import math
import random
import re

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edited,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import records
from viewledger.llm.license_notices import NOTICES
from viewledger.llm.licenses import TemplateIndex, scan_licenses


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(NOTICES, 0.8, 1e-6)


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"\w+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def test_distinguishes_similar_notices_at_any_offset(index):
    texts = [
        f"{generate_prose(i, i % 70)}\n{notice.upper()}\n{generate_prose(i, i % 9)}"
        for i, (_, notice) in enumerate(NOTICES)
    ]
    assert index.scan(pa.array(texts))["licenses"] == [[name] for name, _ in NOTICES]


def test_lsh_banding_matches_brute_force_sliding_window():
    rng = random.Random(1)
    templates = [
        (f"L{size}", generate_prose(size, size))
        for size in (3, 6, 10, 18, 19, 40, 66, 130)
    ]
    texts = []
    for seed in range(240):
        notice = rng.choice(templates)[1]
        edited_notice = edited(notice, seed, rng.randint(0, len(notice.split()) // 8))
        texts.append(
            f"{generate_prose(1000 + seed, rng.randrange(150))} {edited_notice} {generate_prose(2000 + seed, seed % 20)}"
        )

    def meets_containment_threshold(notice: str, text: str) -> bool:
        notice_shingles = set(shingles(notice))
        text_shingles = shingles(text)
        width = len(shingles(notice))
        max_overlap = max(
            len(notice_shingles.intersection(text_shingles[i : i + width]))
            for i in range(len(text_shingles))
        )
        return max_overlap >= math.ceil(round(0.8 * len(notice_shingles), 9))

    expected = [
        [
            name
            for name, notice in templates
            if meets_containment_threshold(notice, text)
        ]
        for text in texts
    ]
    assert (
        TemplateIndex(templates, 0.8, 1e-6).scan(pa.array(texts))["licenses"]
        == expected
    )
    assert 20 < expected.count([]) < 200


def test_banding_meets_miss_probability_bound(index):
    assert all(
        scale.banding.miss_probability(scale.least_similarity) <= 1e-6
        for scale in index.scales
    )


def test_edge_case_rows_and_notice_spans_in_long_text(spark):
    text = f"😀 Released under the MIT License.\n{generate_prose(1, 100_000)}\nLicensed under CC BY-NC 4.0."
    rows = [
        *make_edge_case_rows(),
        (90, "The MIT press has the rights; a license is reserved."),
        (None, text),
        (None, text),
    ]
    result_rows = records(
        scan_licenses(with_conflicting_columns(documents(spark, rows)))
    )
    assert len(result_rows) == len(rows)
    for row in result_rows:
        matched_texts = [
            text[notice["start"] : notice["end"]] for notice in row["notices"]
        ]
        expected = (["CC-BY-NC-4.0", "MIT"], ["under the MIT License", "CC BY-NC 4.0"])
        assert (row["licenses"], matched_texts) == (
            expected if row["doc_id"] is None else ([], [])
        )


def test_empty_input_and_texts_without_words(spark, index):
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert index.scan(pa.array(["", "..."]))["licenses"] == [[], []]


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError):
        TemplateIndex([("MIT", "MIT License")], 0.8, 1e-6)
