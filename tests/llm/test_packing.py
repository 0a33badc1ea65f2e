from __future__ import annotations

import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import records
from viewledger.llm.bm25 import (
    BUCKETS,
    CorpusIndex,
    CorpusStatistics,
    Postings,
    ShardIndex,
)
from viewledger.llm.encoding import (
    DictionaryEncodedWords,
    Encoder,
    read_tokenizer_definition,
)
from viewledger.llm.packing import (
    PackingConfig,
    _index_shard,
    list_pieces,
    pack_documents,
)
from viewledger.llm.tokens import hash_words

EDGE_CASE_CHARACTERS = "aAsté'. \n\u0301\u0338\u00a0=1İΣ"
SMALL_PACKING_CONFIG = PackingConfig(window=256, pad_id=7, shard_bytes=40_000)
UNIFORM_IDF_STATISTICS = CorpusStatistics(
    np.ones(BUCKETS, np.float32), mean_words=100.0, total_bytes=0
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_definition())


def encode(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(
            DictionaryEncodedWords(pa.chunked_array([[text] for text in texts]))
        )
    ]


def generate_topic_documents(num_docs: int, topics: int) -> list[tuple[int, str]]:
    rng = random.Random(1)
    vocabularies = [
        generate_prose(topic, 40, sentence=40).lower().split()
        for topic in range(topics)
    ]
    return [
        (doc_id, " ".join(rng.choices(vocabularies[doc_id % topics], k=15)))
        for doc_id in range(num_docs)
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(codec="utf-8")),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    assert encoder.by_word
    assert encode(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    definition = read_tokenizer_definition(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    tokenizer = Tokenizer.from_str(definition)
    texts = EDGE_CASE_TEXTS[1:-2]
    assert encode(Encoder(definition), texts) == [
        tokenizer.encode(x, add_special_tokens=False).ids for x in texts
    ]


def test_every_token_of_edge_case_rows_is_packed_exactly_once(spark, tokenizer):
    rows = [
        *(row[:2] for row in make_edge_case_rows()),
        (5, EDGE_CASE_TEXTS[5]),
        (None, "no id"),
        (None, "no id"),
    ]
    rows += [(100 + i, generate_prose(i, i * 3)) for i in range(100)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), packing=SMALL_PACKING_CONFIG
    )
    windows_df = spark.createDataFrame(packed_df.toArrow())
    reconstructed = defaultdict(list)
    for piece in sorted(
        records(list_pieces(windows_df)), key=lambda piece: piece["start"]
    ):
        ids = reconstructed[piece["doc_id"], piece["copy"], piece["doc_tokens"]]
        assert piece["start"] == len(ids)
        ids += np.frombuffer(piece["ids"], "<u4").tolist()
    expected = [
        (doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text in rows
    ]
    assert Counter((key[0], *ids) for key, ids in reconstructed.items()) == Counter(
        expected
    )
    assert all(key[2] == len(ids) for key, ids in reconstructed.items())

    padded_per_shard = Counter()
    for window in records(windows_df):
        offsets = np.cumsum(
            [0] + [piece["length"] for piece in window["pieces"]]
        ).tolist()
        assert [piece["offset"] for piece in window["pieces"]] + [
            window["n_tokens"]
        ] == offsets
        assert np.frombuffer(window["ids"], "<u4")[offsets[-1] :].tolist() == [7] * (
            256 - offsets[-1]
        )
        padded_per_shard[window["sequence_id"] >> 32] += offsets[-1] < 256
    assert len(padded_per_shard) > 3 and max(padded_per_shard.values()) == 1


def test_windows_group_related_texts_and_separate_duplicates_regardless_of_partitioning(
    spark,
):
    rows = generate_topic_documents(600, topics=10) * 2
    first, second = (
        sorted(
            records(pack_documents(df, packing=SMALL_PACKING_CONFIG)),
            key=lambda window: window["sequence_id"],
        )
        for df in (documents(spark, rows), documents(spark, rows[::-1], 7))
    )
    assert first == second and len({window["sequence_id"] for window in first}) == len(
        first
    )
    window_doc_ids = [
        [piece["doc_id"] for piece in window["pieces"]] for window in first
    ]
    assert (
        np.mean(
            [a % 10 == b % 10 for ids in window_doc_ids for a, b in zip(ids, ids[1:])]
        )
        > 0.8
    )
    assert np.mean([len(set(ids)) < len(ids) for ids in window_doc_ids]) < 0.02


def test_shard_ranks_by_bm25_using_global_corpus_statistics(spark):
    rows = [
        (doc_id, generate_prose(doc_id, 20 + doc_id).replace(".", "").lower())
        for doc_id in range(80)
    ]
    term_freqs = [Counter(text.split()) for _, text in rows]
    doc_freq = Counter(word for tf in term_freqs for word in tf)
    mean_length = np.mean([tf.total() for tf in term_freqs])

    def score(tf: Counter) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        idf = {
            word: math.log(1 + (80.5 - doc_freq[word]) / (doc_freq[word] + 0.5))
            for word in term_freqs[0]
        }
        return sum(
            idf[word] * tf[word] * 2.2 / (tf[word] + length_norm)
            for word in term_freqs[0]
        )

    shard = DictionaryEncodedWords(pa.chunked_array([[text for _, text in rows[:40]]]))
    index = ShardIndex(shard, CorpusStatistics.gather(documents(spark, rows)))
    matching_ids = [doc_id for doc_id in range(1, 40) if score(term_freqs[doc_id])]
    assert index.neighbours(0, np.arange(40) > 0, 100).tolist() == sorted(
        matching_ids, key=lambda n: -score(term_freqs[n])
    )


def test_long_rare_term_queries_are_fully_scored_in_bounded_memory():
    num_terms = 2000
    num_docs = 20_000
    docs_per_term = 30
    num_queries = 26
    rng = np.random.default_rng(1)
    doc_ids = np.concatenate(
        [rng.choice(num_docs, docs_per_term, replace=False) for _ in range(num_terms)]
    )
    scores = rng.integers(1, 9, len(doc_ids)).astype(np.float32)
    vocabulary = np.arange(num_terms, dtype=np.uint64)
    index = Postings(vocabulary, np.full(num_terms, docs_per_term), doc_ids, scores)
    query_args = (
        vocabulary,
        np.full(num_terms, num_queries),
        np.tile(np.arange(num_terms), num_queries),
        np.arange(num_queries + 1) * num_terms,
    )
    expected = np.bincount(doc_ids, scores, num_docs)
    eligible = np.ones(num_docs, bool)
    assert np.array_equal(
        np.vstack([totals for _, totals in index.score(*query_args, eligible)]),
        [expected] * num_queries,
    )

    tracemalloc.start()
    try:
        list(index.score(*query_args, eligible))
        assert tracemalloc.get_traced_memory()[1] < 8 * num_queries * len(doc_ids)
    finally:
        tracemalloc.stop()


def test_shard_indexing_uses_bounded_memory_per_word(encoder):
    texts = [" ".join([generate_prose(seed, 100)] * 5) for seed in range(100)]
    table = pa.concat_tables([pa.table({"doc_id": range(100), "text": texts})] * 40)
    tracemalloc.start()
    try:
        _index_shard(0, table, encoder, UNIFORM_IDF_STATISTICS)
        assert tracemalloc.get_traced_memory()[1] < 16 * 500 * len(table)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("words_per_step", [1, 70])
def test_token_ids_and_postings_are_independent_of_chunk_step_and_cache_size(
    tokenizer, monkeypatch, words_per_step
):
    texts = [
        "",
        *(generate_prose(seed, seed % 40) for seed in range(300)),
        "again " * 300,
        " ",
        "",
    ]
    expected = ShardIndex(
        DictionaryEncodedWords(pa.chunked_array([texts])), UNIFORM_IDF_STATISTICS
    ).to_bytes()
    monkeypatch.setattr("viewledger.llm.encoding._WORDS_PER_STEP", words_per_step)
    monkeypatch.setattr("viewledger.llm.encoding.REMEMBERED_WORDS", 50)
    chunked = DictionaryEncodedWords(
        pa.chunked_array([texts[:1], texts[1:200], texts[200:]])
    )
    assert ShardIndex(chunked, UNIFORM_IDF_STATISTICS).to_bytes() == expected
    encoder = Encoder(read_tokenizer_definition())
    for batch in (texts[:5], texts[::-1], texts):
        assert encode(encoder, batch) == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_texts_and_pieces_are_streamed_in_small_arrow_batches(spark, monkeypatch):
    input_df = documents(
        spark, list(enumerate([generate_prose(seed, 1000) for seed in range(10)] * 80))
    ).coalesce(1)
    map_in_arrow = type(input_df).mapInArrow
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    small_batches = spark.sparkContext.accumulator(0)
    large_batches = spark.sparkContext.accumulator(0)
    original_limit = spark.conf.get(conf_key)

    def count_by_size(batches):
        for batch in batches:
            if {"text", "sequence_id"} & set(batch.schema.names):
                (small_batches if batch.nbytes < 2 << 20 else large_batches).add(1)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: count_by_size(func(count_by_size(batches))), schema
        )

    monkeypatch.setattr(type(input_df), "mapInArrow", instrumented_map_in_arrow)
    windows = records(pack_documents(input_df, packing=PackingConfig(end_id=70_000)))
    assert (
        small_batches.value
        and not large_batches.value
        and spark.conf.get(conf_key) == original_limit
    )
    assert (
        sum(
            np.count_nonzero(np.frombuffer(window["ids"], "<u4") == 70_000)
            for window in windows
        )
        == 800
    )


def test_postings_are_deleted_from_disk_after_ordering(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(
        "viewledger.sources.files.shared_folder", lambda _: str(tmp_path)
    )
    windows_df = pack_documents(
        documents(spark, generate_topic_documents(50, topics=5))
    )
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert "ids" in stored_columns and "postings" not in stored_columns
    assert {piece["doc_id"] for piece in records(list_pieces(windows_df))} == set(
        range(50)
    )


def assert_best_unused_neighbours(
    rows: list[tuple[int, str]], windows: list[dict], idf: np.ndarray
) -> None:
    """Replay the windows in order and assert that no unused document has a higher BM25 score than each neighbour."""
    term_freqs = {doc_id: Counter(text.lower().split()) for doc_id, text in rows}
    mean_length = np.mean([tf.total() for tf in term_freqs.values()])
    words = sorted(set().union(*term_freqs.values()))
    word_idf = dict(zip(words, idf[hash_words(pa.array(words)) % len(idf)].tolist()))

    def score(seed: int, doc_id: int) -> float:
        tf = term_freqs[doc_id]
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / mean_length)
        return sum(
            word_idf[word] * tf[word] * 2.2 / (tf[word] + length_norm)
            for word in term_freqs[seed].keys() & tf.keys()
        )

    unused_ids = set(term_freqs)
    for window in sorted(windows, key=lambda window: window["sequence_id"]):
        seed, *neighbours = (piece["doc_id"] for piece in window["pieces"])
        unused_ids.discard(seed)
        scores = {doc_id: score(seed, doc_id) for doc_id in {*unused_ids, *neighbours}}
        for doc_id in neighbours:
            unused_ids.discard(doc_id)
            assert scores[doc_id] >= max(
                (scores[other_id] for other_id in unused_ids), default=0
            ) * (1 - 1e-5)
    assert not unused_ids


@pytest.mark.parametrize("first_depth", [2, 512])
def test_seed_is_packed_with_top_unused_neighbours_across_shards(
    spark, monkeypatch, first_depth
):
    monkeypatch.setattr(
        "viewledger.llm.packing._FIRST_DEPTH", first_depth, raising=False
    )
    rows = [
        (doc_id, f"the {generate_prose(doc_id, 10 + doc_id % 20)}")
        for doc_id in range(200)
    ]
    input_df = documents(spark, rows)
    windows = records(
        pack_documents(input_df, packing=PackingConfig(window=256, shard_bytes=20_000))
    )
    assert_best_unused_neighbours(rows, windows, CorpusStatistics.gather(input_df).idf)
    assert sum(window["n_tokens"] < 256 for window in windows) <= 1


@pytest.mark.parametrize("lists_per_merge", [2, 8])
def test_search_collects_only_merged_results_to_driver(
    spark, monkeypatch, lists_per_merge
):
    monkeypatch.setattr("viewledger.llm.bm25._LISTS_PER_MERGE", lists_per_merge)
    texts = ["the " * (1 + i % 7) + "of " * (i // 7) for i in range(800)]
    statistics = CorpusStatistics.gather(documents(spark, list(enumerate(texts))))
    shard_slices = {shard: slice(shard * 200, shard * 200 + 200) for shard in range(4)}
    full_index, *shards = (
        ShardIndex(
            DictionaryEncodedWords(pa.chunked_array([texts[doc_slice]])), statistics
        )
        for doc_slice in (slice(800), *shard_slices.values())
    )
    shards_df = spark.createDataFrame(
        list(enumerate(shard.to_bytes() for shard in shards)),
        "shard long, postings binary",
    )

    collected, to_arrow = [], type(shards_df).toArrow
    monkeypatch.setattr(
        type(shards_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    seeds = np.arange(7)[::-1]
    eligible = np.ones(800, bool)
    rankings = CorpusIndex(shards_df, shard_slices).neighbours(seeds, eligible, 200)
    assert [ranking.tolist() for ranking in rankings] == [
        full_index.neighbours(seed, eligible, 200).tolist() for seed in seeds
    ]
    assert collected[-1].nbytes < 4 * 200


def test_duplicates_across_shards_tie_and_rank_by_document_index(spark):
    duplicates = [generate_prose(seed, 300) for seed in range(10)]
    shard_texts = [
        duplicates + [generate_prose(100 * size + i, 20 * size) for i in range(90)]
        for size in (1, 5, 25)
    ]
    statistics = CorpusStatistics.gather(
        documents(spark, list(enumerate(sum(shard_texts, []))))
    )
    serialized = [
        ShardIndex(
            DictionaryEncodedWords(pa.chunked_array([texts])), statistics
        ).to_bytes()
        for texts in shard_texts
    ]
    shards_df = spark.createDataFrame(
        list(enumerate(serialized)), "shard long, postings binary"
    )
    index = CorpusIndex(
        shards_df, {shard: slice(shard * 100, shard * 100 + 100) for shard in range(3)}
    )
    for ranking in index.neighbours(np.arange(200, 220), np.ones(300, bool), 300):
        duplicate_ids = ranking[ranking % 100 < len(duplicates)].reshape(
            len(duplicates), 3
        )
        assert (np.diff(duplicate_ids) == 100).all()


def test_search_prunes_documents_that_cannot_reach_top_k(spark, monkeypatch):
    monkeypatch.setattr("viewledger.llm.bm25._SPARE_KEYS", 1)
    monkeypatch.setattr("viewledger.llm.query_blocks._SCORES_PER_STEP", 2000)
    rng = random.Random(1)
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.sample(words, 10 if i % 10 else 150)) for i in range(600)]
    statistics = CorpusStatistics.gather(documents(spark, list(enumerate(texts))))
    shard_slices = {shard: slice(shard * 300, shard * 300 + 300) for shard in range(2)}
    shards = [
        ShardIndex(
            DictionaryEncodedWords(pa.chunked_array([texts[doc_slice]])), statistics
        )
        for doc_slice in shard_slices.values()
    ]
    shards_df = spark.createDataFrame(
        list(enumerate(shard.to_bytes() for shard in shards)),
        "shard long, postings binary",
    )
    map_in_arrow = type(shards_df).mapInArrow
    multiplications = spark.sparkContext.accumulator(0)

    def count_multiplications(batches):
        with mock.patch("numpy.matmul", wraps=np.matmul) as matmul:
            yield from batches
        multiplications.add(
            sum(len(call.args[0]) * call.args[1].size for call in matmul.call_args_list)
        )

    def instrumented_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: count_multiplications(func(batches)), schema
        )

    monkeypatch.setattr(type(shards_df), "mapInArrow", instrumented_map_in_arrow)
    index = CorpusIndex(shards_df, shard_slices)
    seeds = np.arange(0, 600, 10)
    eligible = np.ones(600, bool)
    full_rankings = index.neighbours(seeds, eligible, 600)
    full_multiplications = multiplications.value
    assert np.array_equal(
        index.neighbours(seeds, eligible, 5), [ranking[:5] for ranking in full_rankings]
    )
    assert 0 < multiplications.value - full_multiplications < full_multiplications / 5


def test_seed_query_uses_all_document_terms(spark):
    keywords = " ".join(f"word{i}" for i in range(40))
    rows = [
        (0, f"{keywords} {keywords} link"),
        (1, keywords),
        (2, "unrelated"),
        (3, "link"),
    ]
    (window,) = records(pack_documents(documents(spark, rows)))
    assert [piece["doc_id"] for piece in window["pieces"]] == [0, 1, 3, 2]


def test_identical_texts_are_distributed_across_shards(spark):
    windows = records(
        pack_documents(
            documents(spark, [(doc_id, "all alike") for doc_id in range(3000)]),
            None,
            SMALL_PACKING_CONFIG,
        )
    )
    shard_sizes = Counter(
        window["sequence_id"] >> 32 for window in windows for _ in window["pieces"]
    )
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 400


def test_empty_input_and_texts_without_words(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
    assert [
        window["n_tokens"]
        for window in records(pack_documents(documents(spark, [(1, None), (2, " ")])))
    ] == [2]
