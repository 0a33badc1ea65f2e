"""Jobs that run the corpus operators on an input folder with their production settings.

Each job returns a compact summary of its operator's result for every row. Call the operators directly to get the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.llm import chat, mixing, quality_rules
from viewledger.llm.columns import text_or_empty
from viewledger.llm.exact_dedup import find_exact_duplicates
from viewledger.llm.licenses import scan_licenses
from viewledger.llm.near_dedup import SimilarityConfig, find_near_duplicates
from viewledger.llm.packing import list_pieces, pack_documents
from viewledger.llm.quality_classifier import fit_quality, score_quality
from viewledger.llm.sharding import shuffle_into_shards, write_shards
from viewledger.llm.tables import read_table
from viewledger.llm.toxicity import fit_toxicity, score_toxicity
from viewledger.llm.training import clean_labels, held_out
from viewledger.operators.lineage import materialize
from viewledger.sources.files import ScratchFolder

# Weights cycled over the sources, output size relative to the corpus, and maximum number of uses per text.
MIX = {"weights": (3, 1, 2), "volume": 1.5, "max_repeats": 2}


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Materialize the rule results for all documents, then apply the base and standard policies."""
    rule_results = materialize(
        quality_rules.compute_rule_results(read_table(spark, source, "documents"))
    )
    policy_results = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps()
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return policy_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_bits", "policy"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources and return each input row's size and sampled word count, with its source's size and target."""
    sizes = mixing.document_sizes(read_table(spark, source, "documents"))
    plan = mixing.plan_mix(sizes, **MIX)
    sampled = mixing.mix_sources(sizes, plan).withColumn("taken", F.col("size"))
    all_rows = sampled.union(sizes.withColumn("taken", F.lit(0)))
    sampled_totals = all_rows.groupBy(*sizes.columns).agg(F.sum("taken").alias("taken"))
    return mixing.join_sources(sampled_totals, plan).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate"
    )


def near_duplicates(
    spark: SparkSession, source: str, threshold: float = 0.85
) -> DataFrame:
    """Group documents whose five-word shingle similarity reaches ``threshold``, keeping the smallest id per group."""
    return find_near_duplicates(
        read_table(spark, source, "documents"), SimilarityConfig(threshold)
    )


def chat_examples(spark: SparkSession, source: str) -> DataFrame:
    """Format all conversations as training examples with loss masks."""
    return chat.assemble_examples(
        chat.format_turns(read_table(spark, source, "conversations"))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and the text selected by the loss mask.

    Matching input and output digests prove that turn boundaries were preserved. SHA-256 needs its whole input at
    once, so this last step, unlike the formatting, collects each conversation into a single row.
    """
    examples = chat.assemble_examples(chat.format_turns(turns))
    parsed_part = F.struct(
        "part",
        chat.parse_turns(F.col("text")).alias("turns"),
        chat.loss_text("segments").alias("loss"),
    )
    conversations = examples.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_part)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.every(F.size("faults") == 0).alias("well_ordered"),
    )
    turn_texts = F.transform(
        F.flatten("parts.turns"),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    loss_text = F.array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        F.size(turn_texts).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turn_texts, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "well_ordered",
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group documents with identical text, keeping the largest id per group."""
    return find_exact_duplicates(read_table(spark, source, "documents"), keep="largest")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a toxicity classifier on the labels that are not held out, then score all documents."""
    documents = read_table(spark, source, "documents")
    scored = score_toxicity(
        documents, fit_toxicity(documents, _read_training_labels(spark, source))
    )
    return scored.select(*_prediction_columns(0.5), F.size("hits").alias("n_hits"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a quality classifier on the training split's positives and on unlabelled text, then score all documents."""
    documents = read_table(spark, source, "documents")
    trusted = clean_labels(_read_training_labels(spark, source), "quality").filter(
        "label = 1"
    )
    return score_quality(documents, fit_quality(documents, trusted)).select(
        *_prediction_columns(0.3)
    )


def declared_licenses(spark: SparkSession, source: str) -> DataFrame:
    """List the licences declared in each document and their locations."""
    return scan_licenses(read_table(spark, source, "documents"))


def shuffled_shards(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 8
) -> DataFrame:
    """Write all documents as shuffled shards with equal row counts, and return a manifest of the written rows."""
    sharded = shuffle_into_shards(read_table(spark, source, "documents"), shards)
    text_bytes = text_or_empty().cast("binary")
    return write_shards(sharded, target or ScratchFolder(spark) / "shards").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into windows of related texts, and return the position of each piece."""
    return piece_digests(
        pack_documents(read_table(spark, source, "documents"), tokenizer)
    )


def piece_digests(windows: DataFrame) -> DataFrame:
    """Return one row per piece of the packed windows, with a CRC32 checksum in place of its token ids."""
    pieces = list_pieces(windows).withColumn("ids_crc32", F.crc32("ids"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def _read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").filter(~held_out())


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
