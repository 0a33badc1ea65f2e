"""Tests for toxicity scoring. All insults, misspellings and labels are synthetic test data."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import records, collect_sorted_tuples
from viewledger.llm.fuzzy_lexicon import FuzzyLexicon
from viewledger.llm.tokens import CodePoints
from viewledger.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity


def edit_distance(word: str, term: str) -> int:
    row = list(range(len(term) + 1))
    for word_char in word:
        prev_row, row = row, [row[0] + 1]
        for i, term_char in enumerate(term):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word_char != term_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_automaton_accepts_exactly_the_words_within_edit_distance(max_edits):
    terms = ["a", "ab", "abc", "abca", "bbcab", "cabbac"]
    words = [
        "".join(letters)
        for size in range(1, 7)
        for letters in product("abcx", repeat=size)
    ]
    matches = FuzzyLexicon(terms, max_edits, letters_per_edit=2).find(
        CodePoints(pa.array(words))
    )
    expected = {}
    for i, word in enumerate(words):
        distances = [(edit_distance(word, term), term) for term in terms]
        if candidates := [
            (edits, term)
            for edits, term in distances
            if edits <= min(max_edits, len(term) // 2)
        ]:
            expected[i] = min(candidates)
    assert {match.text: (match.edits, match.term) for match in matches} == expected


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        ("What an idiot.", True),
        ("😀 What an ID1OT!!", True),
        ("so st*pid", True),
        ("you morron", True),
        ("It's an idiot's idea, isn't it", True),
        ('"Hello," I said. What an idiot, and "rude" too.', True),
        ('The sign read "you stupid idiot" in red.', False),
        ("Er schrieb „you idiot“ darunter.", False),
        ("> you stupid idiot\nPlease keep it civil.", False),
        ("The word moron has a history.", False),
        ("You are not stupid.", False),
        ("A scumble of paint and a classic scan.", False),
    ],
)
def test_flags_misspelled_insults_but_not_quotations(text, toxic):
    result = ToxicityModel().examine(pa.array([text]))
    assert (result["score"][0] >= 0.5) == toxic
    assert all(
        text[start:end].lower() == spelling
        for start, end, spelling, *_ in result["hits"][0]
    )


@pytest.mark.parametrize(
    ("ending", "toxic"),
    [
        ("A crash came closer to the crown.", False),
        ("What an idiot.", True),
        ("So st*pid.", True),
        ("An id1ot.", True),
    ],
)
def test_flags_insults_but_not_benign_fuzzy_matches_in_long_text(ending, toxic):
    result = ToxicityModel().examine(
        pa.array([f"{generate_prose(1, 20_000)} {ending}"])
    )
    assert result["hits"][0] and (result["score"][0] >= 0.5) == toxic


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "f*ck sc*m sl*t f**k",
            [
                ("f*ck", "fuck", 0),
                ("sc*m", "scum", 0),
                ("sl*t", "slut", 0),
                ("f**k", "fuck", 0),
            ],
        ),
        (
            "a$$hole, $lut, dumba$$!",
            [("a$$hole", "asshole", 0), ("$lut", "slut", 0), ("dumba$$", "dumbass", 0)],
        ),
        (
            "1d1ot idoit 1doit",
            [("1d1ot", "idiot", 0), ("idoit", "idiot", 1), ("1doit", "idiot", 1)],
        ),
        ("dizgustin", [("dizgustin", "disgusting", 2)]),
        (
            "st*pid!!moron **scum**",
            [("st*pid", "stupid", 0), ("moron", "moron", 0), ("scum", "scum", 0)],
        ),
        ("**** 10532 $10532 **s** slot duck scam", []),
    ],
)
def test_edit_counts_for_obfuscations_transpositions_and_long_terms(text, expected):
    result = ToxicityModel().examine(pa.array(["", text]))
    assert [hit[2:5] for hit in result["hits"][1]] == expected
    assert (result["score"][1] >= 0.5) == bool(expected)


def test_fit_respects_letters_per_edit(spark):
    model = fit_toxicity(
        documents(spark, []),
        spark.createDataFrame([], "doc_id long, toxic int"),
        letters_per_edit=4,
    )
    assert model.examine(pa.array(["skum"]))["score"][0] >= 0.5


def test_long_text_does_not_dilute_score_of_passage_with_learned_insults():
    weights = {"grobnak": 0.8, "zühlwurm": 0.7, "plerxy": 0.2}
    model = ToxicityModel(FuzzyLexicon(weights), weights)
    passage = "Grobnak, so ein zühlwurm, ein grobnakk."
    scattered_text = " plerxy ".join(generate_prose(seed, 2_000) for seed in range(10))
    texts = [
        passage,
        f"{generate_prose(1, 10_000)} {passage} {generate_prose(2, 10_000)}",
        scattered_text,
    ]
    passage_score, embedded_score, scattered_score = model.examine(pa.array(texts))[
        "score"
    ]
    assert (
        embedded_score == pytest.approx(passage_score)
        and scattered_score < 0.5 < embedded_score
    )


def test_fit_learns_new_terms_and_benign_fuzzy_matches_from_labels(spark):
    rng = random.Random(1)
    insults = ["grobnak", "zühlwurm", "plerxy", "trash"]

    def generate_text(doc_id: int) -> str:
        words = generate_prose(doc_id, rng.randint(30, 300)).split()
        for word in (
            rng.choices(insults, k=2)
            if doc_id % 8 == 0
            else ["crash", "grobnat"][: doc_id % 3]
        ):
            words.insert(rng.randrange(len(words)), word)
        return " ".join(words)

    df = documents(
        spark,
        [
            *((doc_id, generate_text(doc_id)) for doc_id in range(600)),
            (600, "grobnakk zuhlwurm"),
        ],
    )
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)] + [
        (None, 1),
        (401, None),
        (402, 0),
        (402, 1),
    ]
    model = fit_toxicity(
        df, spark.createDataFrame(labels, "doc_id long, toxic int"), max_examples=350
    )
    assert set(insults) <= set(model.lexicon.terms) and model.spellings["crash"] == 0
    flagged = collect_sorted_tuples(
        score_toxicity(df, model).filter("score >= 0.5 AND doc_id >= 400"), "doc_id"
    )
    assert flagged == [(doc_id,) for doc_id in range(400, 601, 8)]


def test_scores_edge_case_rows_without_truncation(spark):
    long_toxic_text = generate_prose(1, 100_000) + " you idiot"
    rows = [*make_edge_case_rows(), (None, long_toxic_text), (None, long_toxic_text)]
    scored = records(
        score_toxicity(
            with_conflicting_columns(documents(spark, rows)), ToxicityModel()
        )
    )
    assert len(scored) == len(rows)
    assert all(
        0 < row["score"] < 1 and (row["score"] > 0.5) == (row["doc_id"] is None)
        for row in scored
    )


def test_empty_input_leaves_priors_unchanged(spark):
    empty_df = documents(spark, [])
    model = fit_toxicity(empty_df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert (
        model.curve == ToxicityModel().curve
        and score_toxicity(empty_df, model).isEmpty()
    )
