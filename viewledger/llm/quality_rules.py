"""Rule-based quality filtering, with each document's failed rules stored as a bitmask.

Texts are scanned once to compute per-document metrics and set one bit per failed rule. Policies are versioned rule
sets, so applying, comparing or ablating them only needs the stored bitmasks and never rescans the texts.
Everything runs in the JVM, and evaluating the rules requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    count_matches,
    expand_struct_once,
    let,
    text_or_empty,
    words,
)

# Failure condition for each rule. Append only: a rule's position determines its bit in stored results.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > n_letters",
    "few_letters": "2 * n_letters < word_chars",
    "unfinished_lines": "10 * n_finished_lines < n_lines",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
PHRASE_WORDS = 3
_POSITION_BITS = 31


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass. Never modify a published version; add a new one."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        return F.col("failed_bits").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "capitals",
        "few_letters",
    ),
)
PROSE_ONLY_POLICY = Policy("v3", (*STANDARD_POLICY.rules, "unfinished_lines"))


def compute_rule_results(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full text and the ``failed_bits`` bitmask for each input row.

    A null text is treated as empty and fails ``too_short``. Null and duplicate ids pass through, other columns
    are ignored, and empty input gives empty output.
    """
    return _evaluate_rules(documents, F.col("doc_id"))


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag, the ``policy`` version and any rejection ``reasons`` to the rule results."""
    failed_rules = [
        F.when(F.col("failed_bits").bitwiseAND(RULE_BITS[name]) != 0, name)
        for name in policy.rules
    ]
    reasons = F.array_compact(F.array(*failed_rules).cast("array<string>"))
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy": F.lit(policy.version), "reasons": reasons}
    )


def filter_by_rules(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of their names."""
    return (
        _evaluate_rules(documents, F.struct("*").alias("document"))
        .filter(policy.keeps())
        .select("document.*")
    )


def compute_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule in a policy, count the documents it ``fails`` and the documents and words regained by removing it.

    ``covered_by`` is a bitmask of the policy's other rules that also reject every document failing this rule.
    """
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(RULE_BITS[name]).alias("bit"))
            for name in policy.rules
        )
    )
    fails_rule = policy.violations().bitwiseAND(F.col("bit")) != 0
    is_only_failure = policy.violations() == F.col("bit")
    return (
        _aggregate_by_failed_bits(rule_results)
        .select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            _sum_if("documents", fails_rule).alias("fails"),
            _sum_if("documents", is_only_failure).alias("documents_regained"),
            _sum_if("words", is_only_failure).alias("words_regained"),
            F.zeroifnull(
                F.bit_and(F.when(fails_rule, policy.violations() - F.col("bit")))
            ).alias("covered_by"),
        )
    )


def compare_policies(
    rule_results: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, PROSE_ONLY_POLICY),
) -> DataFrame:
    """Count the documents and words that each policy keeps."""
    policy_results = F.array(
        *(
            F.struct(
                F.lit(policy.version).alias("policy"), policy.keeps().alias("kept")
            )
            for policy in policies
        )
    )
    kept_totals = [
        _sum_if(metric, F.col("kept")).alias(f"{metric}_kept")
        for metric in ("documents", "words")
    ]
    return (
        _aggregate_by_failed_bits(rule_results)
        .select("*", F.inline(policy_results))
        .groupBy("policy")
        .agg(*kept_totals)
    )


def _aggregate_by_failed_bits(rule_results: DataFrame) -> DataFrame:
    return rule_results.groupBy("failed_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )


def _sum_if(col_name: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(col_name)).otherwise(0))


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    failed_bits = sum(
        F.when(F.expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    )
    metrics = documents.select(
        passthrough_col, expand_struct_once(_compute_text_metrics(text_or_empty()))
    )
    return metrics.withColumn("failed_bits", failed_bits.cast("long"))


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(tokens: Column, lines: Column) -> Column:
        word_chars = F.length(F.concat_ws("", tokens))
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": word_chars,
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_phrases(tokens),
            "n_lines": F.size(lines),
            "n_finished_lines": F.size(
                F.filter(
                    lines, lambda line: F.rtrim(line).substr(-3, 3).rlike("[.!?…。]")
                )
            ),
            "n_letters": word_chars
            - count_matches(text, rf"[^a-z{WHITESPACE_CHARS}\p{{L}}\p{{M}}]"),
            "n_capitals": count_matches(text, r"\p{Lu}"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        words(text),
        lambda tokens: let(non_blank_lines, lambda lines: build_metrics(tokens, lines)),
    )


def _count_words_in_repeated_phrases(tokens: Column) -> Column:
    """Count the words covered by any n-gram of ``PHRASE_WORDS`` words that occurs more than once in the text.

    Sorting integers is much cheaper than sorting strings, so n-grams are first sorted by hash, with their position
    in the low bits. Only those with a duplicate hash are then sorted and compared as text, which keeps the count exact.
    """

    def encode_phrase(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(tokens[start + offset] for offset in range(PHRASE_WORDS))),
                _POSITION_BITS,
            )
            + start
        )

    def decode_phrase(code: Column) -> Column:
        start = code.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        phrase = F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(PHRASE_WORDS))
        )
        return F.struct(phrase.alias("phrase"), start.alias("start"))

    starts = F.sequence(F.lit(0), F.size(tokens) - PHRASE_WORDS)
    candidates = _repeats(
        F.transform(starts, encode_phrase),
        lambda code: F.shiftright(code, _POSITION_BITS),
    )
    duplicates = _repeats(
        F.transform(candidates, decode_phrase), lambda entry: entry["phrase"]
    )
    word_positions = F.transform(
        duplicates,
        lambda entry: F.array(
            *(entry["start"] + offset for offset in range(PHRASE_WORDS))
        ),
    )
    return F.when(
        F.size(tokens) > PHRASE_WORDS,
        F.size(F.array_distinct(F.flatten(word_positions))),
    ).otherwise(0)


def _repeats(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the array entries whose key occurs more than once. The key must be a prefix of their sort order."""

    def select_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), select_adjacent_duplicates)
