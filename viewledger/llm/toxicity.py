"""Context-aware toxicity scoring based on fuzzy lexicon matching.

``FuzzyLexicon`` finds the hits. Each hit is weighted by how reliably its spelling predicts toxic documents, times its
context score, which is low for a term that is quoted, reported or negated and high for one aimed at the reader.
Ambiguous hits spread over a long text are downweighted, as they are more likely to be false positives, but a text never
scores below its highest-scoring passage. Logistic calibration turns that evidence into a score. Labels are used to
learn terms in any language, spelling weights and the calibration; without labels the seed terms and priors below apply.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewledger.llm.batches import map_texts
from viewledger.llm.fuzzy_lexicon import MASK_CHARACTERS, FuzzyLexicon, fold_case
from viewledger.llm.tokens import CodePoints, fold_character
from viewledger.llm.training import clean_labels, sample_texts, sigmoid
from viewledger.operators.lineage import materialize

# Common English insults.
SEED_TERMS = (
    "asshole bastard bitch clown cretin dickhead disgusting dumbass fuck idiot idiots imbecile jackass loser "
    "moron morons pathetic scum scumbag shithead slut stupid trash twat wanker whore worthless"
).split()

# English cue words indicating that a nearby term is reported, negated or aimed at the reader.
REPORTING_CUES = set(
    "called calling insult phrase quote quoted said says slur term word words wrote".split()
)
NEGATION_CUES = set("aren't isn't never no nobody not wasn't".split())
SECOND_PERSON_CUES = set("u ur you you're your yourself".split())
QUOTED = 0.2
REPORTED = 0.4
DENIED = 0.4
ADDRESSED = 1.5
CUE_WINDOW_WORDS = 4
CONTEXT_CHARACTERS = 160

# Priors: the probability that a document is toxic given a seed term, a learned term or a misspelling, the pseudocount
# and document length that these probabilities assume, and the intercept and slope of the calibration curve.
SEED_PRIOR = 1.0
LEARNED_PRIOR = 0.5
MISSPELLED_PRIOR = 0.9
PRIOR_DOCUMENTS, PRIOR_CHARACTERS = 2, 2_000
PRIOR_CALIBRATION = (-3.0, 6.0)

MAX_TERM_LENGTH = 40
MAX_SPELLINGS = 50_000
_HITS_SCHEMA = "hits array<struct<start:int,end:int,spelling:string,term:string,edits:int,context:double>>"
_WORD = re.compile(r"\w+(?:'\w+)?")
_OBFUSCATION = re.compile(rf"[\d{re.escape(MASK_CHARACTERS)}]")
_SENTENCE_END = re.compile(r"[.!?]\s")
_QUOTE_OPEN = re.compile(
    r"""(?:(?<![\w.,!?])["'“](?=\S)|[„«‘])(?:[^"'“”„«»‘’]|\b['’]\b)*$"""
)
_QUOTE_CLOSE = re.compile(r"""["'“”»’](?!\w)""")


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, weights for known ``spellings`` and unseen ``misspellings`` of each term, and a calibration curve.

    Weights range from 0 to 1 and apply without a length penalty to texts of up to ``usual_characters``.
    """

    lexicon: FuzzyLexicon = field(
        default_factory=lambda: FuzzyLexicon(SEED_TERMS, swaps=True)
    )
    spellings: Mapping[str, float] = field(default_factory=dict)
    misspellings: Mapping[str, float] = field(default_factory=dict)
    curve: tuple[float, float] = PRIOR_CALIBRATION
    usual_characters: float = PRIOR_CHARACTERS

    def weight(self, spelling: str, term: str, edits: int, text_length: int) -> float:
        """Return the weight of a hit, adjusted for text length.

        The odds of a false positive grow linearly with length. Hits of weight 1 are not penalized, and neither are
        spellings with digits or mask characters, which do not occur in benign words.
        """
        edit_weight = (
            self.misspellings.get(term, 2 * MISSPELLED_PRIOR - 1) if edits else 1.0
        )
        base_weight = self.spellings.get(
            spelling, edit_weight * self.spellings.get(term, 1.0)
        )
        length_penalty = (
            1.0
            if _OBFUSCATION.search(spelling)
            else max(1.0, text_length / self.usual_characters)
        )
        return base_weight / (base_weight + (1 - base_weight) * length_penalty)

    def examine(self, texts: pa.Array) -> dict:
        """Return the ``score``, ``evidence`` and nonzero-weight ``hits`` of each text.

        The evidence is the weighted sum of hits over the whole text or over its highest-scoring passage of
        ``usual_characters``, whichever is greater.
        """
        code_points = CodePoints(texts)
        hits = [[] for _ in code_points.texts]
        evidence = np.zeros(len(texts))
        for text_index, start, end, term, edits in self.lexicon.find(code_points):
            text = code_points.texts[text_index]
            spelling = fold_case(text[start:end])
            if weight := self.weight(spelling, term, edits, len(text)):
                context = context_score(text, start, end)
                hits[text_index].append((start, end, spelling, term, edits, context))
                evidence[text_index] += weight * context
        for text_index in np.flatnonzero(evidence):
            if len(code_points.texts[text_index]) > self.usual_characters:
                evidence[text_index] = max(
                    evidence[text_index], self._strongest_passage(hits[text_index])
                )
        intercept, slope = self.curve
        return {
            "score": sigmoid(intercept + slope * np.log1p(evidence)),
            "evidence": evidence,
            "hits": hits,
        }

    def _strongest_passage(self, hits: list[tuple]) -> float:
        """Return the maximum evidence over sliding windows of ``usual_characters``, each scored as a separate text.

        A window must contain an exact or obfuscated match, as long texts have windows with only spurious fuzzy matches.
        """
        starts = np.array([hit[0] for hit in hits])
        hit_scores = [
            self.weight(spelling, term, edits, 0) * context
            for _, _, spelling, term, edits, context in hits
        ]
        is_confident = [
            not edits or bool(_OBFUSCATION.search(spelling))
            for _, _, spelling, _, edits, _ in hits
        ]
        cum_scores = np.cumsum([0, *hit_scores])
        cum_confident = np.cumsum([0, *is_confident])
        ends = np.searchsorted(starts, starts + self.usual_characters)
        return float(
            np.max(
                (cum_scores[ends] - cum_scores[:-1])
                * (cum_confident[ends] > cum_confident[:-1])
            )
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``score`` (0 to 1), ``evidence`` and the ``hits`` in its full text.

    The score depends only on the text. Null or empty text has no hits and gets the minimum score. Null and duplicate
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    return _score_texts(documents, model, "doc_id")


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    seed_terms: Iterable[str] = SEED_TERMS,
    max_examples: int = 50_000,
    max_terms: int = 1_000,
    max_edits: int = 2,
    letters_per_edit: int = 5,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` rows of ``labels`` (doc_id, toxic).

    Up to ``max_terms`` new terms are learned. A term allows one edit per ``letters_per_edit``, up to ``max_edits``.
    Mask characters and look-alike digits do not count as edits.
    """
    examples = materialize(
        sample_texts(documents, clean_labels(labels, "toxic"), max_examples)
    )
    seeds = [fold_case(term) for term in seed_terms]
    lexicon = FuzzyLexicon(
        [*seeds, *_learn_terms(examples, seeds, max_terms)],
        max_edits,
        letters_per_edit,
        swaps=True,
    )
    avg_text_length = (
        examples.agg(F.avg(F.length("text"))).first()[0] or PRIOR_CHARACTERS
    )
    model = _fit_spelling_weights(
        examples, ToxicityModel(lexicon, usual_characters=avg_text_length), seeds
    )
    scored = (
        _score_texts(examples, model, "label").select("evidence", "label").toArrow()
    )
    scored = scored.sort_by([("evidence", "ascending"), ("label", "ascending")])
    return replace(
        model,
        curve=_fit_calibration(
            np.log1p(scored["evidence"].to_numpy()), scored["label"].to_numpy()
        ),
    )


def context_score(text: str, start: int, end: int) -> float:
    """Score how abusive the term at this span is from its context window on the same line. With no cues, return 1."""
    _, line_break, before = text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition(
        "\n"
    )
    after = text[end : end + CONTEXT_CHARACTERS].partition("\n")[0]
    leading = set(_tokenize(_SENTENCE_END.split(before)[-1])[-CUE_WINDOW_WORDS:])
    trailing = set(_tokenize(_SENTENCE_END.split(after)[0])[:CUE_WINDOW_WORDS])
    in_block_quote = before.startswith(">") and (
        line_break or start <= CONTEXT_CHARACTERS
    )
    is_quoted = in_block_quote or (
        _QUOTE_CLOSE.search(after) and _QUOTE_OPEN.search(before)
    )
    discount = (QUOTED if is_quoted else 1) * (
        REPORTED if leading & REPORTING_CUES else 1
    )
    discount *= DENIED if leading & NEGATION_CUES else 1
    return (
        ADDRESSED
        if discount == 1 and (leading | trailing) & SECOND_PERSON_CUES
        else float(discount)
    )


def _tokenize(text: str) -> list[str]:
    return _WORD.findall(text.lower().replace("’", "'"))


def _score_texts(
    df: DataFrame, model: ToxicityModel, passthrough_column: str
) -> DataFrame:
    return map_texts(
        df,
        model.examine,
        f"score double, evidence double, {_HITS_SCHEMA}",
        [passthrough_column],
    )


def _learn_terms(examples: DataFrame, seeds: list[str], limit: int) -> list[str]:
    """Return words that occur mostly in toxic examples and rank among the top predictors for at least one of them.

    The ranking excludes rare but benign words from a toxic text that happens to have many duplicates.
    """
    distinct_words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    words_df = examples.select(
        "doc_id", "label", F.explode(distinct_words).alias("word")
    )
    candidates_df = (
        words_df.filter(F.length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.avg("label").alias("precision"))
        .filter((F.col("toxic") >= 2) & (F.col("precision") >= 0.8))
        .select("word", (F.col("toxic") * F.col("precision") ** 2).alias("strength"))
    )
    strength_window = Window.partitionBy("doc_id").orderBy(F.desc("strength"), "word")
    is_near_best = 4 * F.col("strength") >= F.first("strength").over(strength_window)
    is_top_term = is_near_best & (F.row_number().over(strength_window) <= 3)
    top_terms_df = (
        words_df.filter("label = 1")
        .join(candidates_df, "word")
        .withColumn("explains", is_top_term)
        .filter("explains")
    )
    learned_df = (
        top_terms_df.filter(~F.col("word").isin(seeds))
        .select("word", "strength")
        .distinct()
    )
    top_rows = learned_df.orderBy(F.desc("strength"), "word").limit(limit).collect()
    return [row.word for row in top_rows if all(map(fold_character, row.word))]


def _fit_spelling_weights(
    examples: DataFrame, model: ToxicityModel, seeds: list[str]
) -> ToxicityModel:
    """Fit a weight for each spelling from its examples, so that benign words resembling a term get zero weight.

    The weight for a term's unseen misspellings is estimated from those seen exactly once.
    """

    def smooth_rate(
        toxic_count: Column, total_count: Column, prior: Column | float
    ) -> Column:
        return (toxic_count + PRIOR_DOCUMENTS * prior) / (total_count + PRIOR_DOCUMENTS)

    def collect_weights(
        df: DataFrame, key: str, toxic_prob: Column
    ) -> dict[str, float]:
        return dict(
            df.select(key, F.greatest(2 * toxic_prob - 1, F.lit(0.0))).collect()
        )

    hit_spellings = F.transform(
        "hits", lambda hit: hit.dropFields("start", "end", "context")
    )
    counts_df = materialize(
        _score_texts(examples, model, "label")
        .select("label", F.inline(F.array_distinct(hit_spellings)))
        .groupBy("spelling", "term", "edits")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    )
    singletons_df = counts_df.filter("edits > 0 AND seen = 1")
    singleton_rates_df = singletons_df.groupBy("term").agg(
        smooth_rate(F.sum("toxic"), F.count("*"), MISSPELLED_PRIOR).alias("rare")
    )
    is_learned = (F.col("spelling") == F.col("term")) & ~F.col("term").isin(seeds)
    misspelling_prior = F.coalesce("rare", F.lit(MISSPELLED_PRIOR))
    prior = (
        F.when(F.col("edits") > 0, misspelling_prior)
        .when(is_learned, LEARNED_PRIOR)
        .otherwise(SEED_PRIOR)
    )
    # A learned term was selected for its toxic examples, so exclude one of them to offset the selection bias.
    correction = (is_learned & (F.col("toxic") > 0)).cast("int")
    top_spellings_df = (
        counts_df.join(singleton_rates_df, "term", "left")
        .orderBy("edits", F.desc("seen"), "spelling")
        .limit(MAX_SPELLINGS)
    )
    spellings = collect_weights(
        top_spellings_df,
        "spelling",
        smooth_rate(F.col("toxic") - correction, F.col("seen") - correction, prior),
    )
    return replace(
        model,
        spellings=spellings,
        misspellings=collect_weights(singleton_rates_df, "term", F.col("rare")),
    )


def _fit_calibration(
    feature: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[float, float]:
    """Fit a logistic regression by damped Newton steps, with L2 regularization towards the prior calibration.

    The slope is clipped at zero so that more evidence never lowers the score.
    """
    inputs = np.column_stack([np.ones(len(feature)), feature])
    prior = np.array(PRIOR_CALIBRATION)
    coefficients = prior.copy()
    for _ in range(100):
        predicted = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (predicted - labels) + l2_penalty * (coefficients - prior)
        step = np.linalg.solve(
            (inputs.T * predicted * (1 - predicted)) @ inputs + l2_penalty * np.eye(2),
            gradient,
        )
        coefficients -= step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)
