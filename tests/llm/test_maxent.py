"""Tests for the maximum-entropy language model."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from shoptrail.llm import maxent, queries, vocabulary
from shoptrail.llm.arrays import to_list_array
from shoptrail.llm.maxent import SMOOTHING, _TreeLayout, fit_language_model, score_texts
from tests.llm.brute_force import unigram_scores
from tests.llm.samples import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows, create_isolated_session


def generate_sentence(seed: int) -> str:
    """Generate a sentence in which the first word determines the fourth, and the fourth determines the fifth."""
    rng = random.Random(seed)
    topic = rng.randrange(6)
    return f"open{topic} x{rng.randrange(50)} y{rng.randrange(50)} close{topic} after{topic}"


def chances(
    layout: _TreeLayout,
    weights: np.ndarray,
    ranks: np.ndarray,
    feature_rows: np.ndarray,
) -> np.ndarray:
    """Return the probability of each token given a single context."""
    probs = np.ones(len(ranks))
    for level in layout.softmaxes(
        weights, ranks, np.tile(feature_rows[:, None], len(ranks))
    ):
        probs[level.places] *= level.chances[level.truth]
    return probs


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, [(n, generate_sentence(n)) for n in range(12_000)]),
        stages=2,
    )


def test_learns_adjacent_and_skip_gram_dependencies(spark, model):
    texts = [
        "open1 x3 y4 close1 after1",
        "open2 x3 y4 close1 after1",
        "after1 y4 close1 x3 open1",
    ]
    correct, wrong_topic, shuffled = (
        score_texts(make_documents_df(spark, list(enumerate(texts))), model)
        .sort(1)
        .collect()
    )
    assert correct.score > wrong_topic.score + 1 and wrong_topic.score > shuffled.score
    assert correct.score > correct.base_score + 4
    assert correct.base_score == pytest.approx(shuffled.base_score)


def test_probabilities_sum_to_one_for_any_context(model):
    layout = model.layout
    ranks = np.arange(model.distinct_tokens + 1)
    context = np.array([1, 40, layout.unknown, layout.unknown, 0])
    for rows in layout.feature_rows(context, np.array([0, len(context)])).T:
        assert chances(layout, model.weights, ranks, rows).sum() == pytest.approx(
            1, abs=1e-4
        )
    assert layout.masses(ranks).sum() == pytest.approx(
        model.train_tokens + SMOOTHING * len(ranks)
    )


def test_deep_tree_matches_unigrams_at_zero_weights_and_stays_normalized():
    layout = _TreeLayout(
        np.array([900_000, 500, 7, 2, 1]), np.array([2, 3_000, 777, 5_001, 70_003]), 10
    )
    ranks = np.arange(layout.unknown + 1)
    weights = np.random.default_rng(1).random((1024, 32), np.float32)
    unigrams = layout.masses(ranks) / layout.all_mass
    np.testing.assert_allclose(
        chances(layout, 0 * weights, ranks, np.arange(4)), unigrams, 1e-4
    )
    assert chances(layout, weights, ranks, np.arange(4)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_context_distinguishes_rare_words_with_same_count_and_suffix(spark):
    train_rows = [(n, f"ask{n % 1_500}x say{n % 1_500}x") for n in range(30_000)]
    fitted = fit_language_model(
        make_documents_df(spark, train_rows), stages=1, common_tokens=100
    )
    texts = [
        f"ask{n}x say{(n + shift) % 1_500}x" for n in range(1_500) for shift in (0, 1)
    ]
    scores = (
        score_texts(make_documents_df(spark, list(enumerate(texts))), fitted)
        .sort(1)
        .toArrow()["score"]
        .to_numpy()
    )
    assert (scores[::2] > scores[1::2] + 0.05).mean() > 0.99


@pytest.mark.parametrize("common_tokens", [0, 40])
def test_counts_are_exact_regardless_of_common_token_limit(
    strained_spark, common_tokens
):
    train_rows = [*edge_case_rows(), (1, generate_text(300, 1))]
    rows = [*train_rows, (2, "quite unknown words, ONE of them known")]
    fitted = fit_language_model(
        make_documents_df(strained_spark, train_rows), 10, 1, common_tokens
    )
    scores = score_texts(make_documents_df(strained_spark, rows), fitted).toArrow()
    expected = unigram_scores(
        [text for _, text in train_rows], [text for _, text in rows]
    )
    assert_rows(
        scores.drop("score"),
        [(doc_id, *values) for (doc_id, _), values in zip(rows, expected)],
    )
    assert all(-np.inf < score < 0 for score in scores["score"].to_pylist())


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}
    )
    rows = [(n, generate_sentence(n)) for n in reversed(range(12_000))]
    refitted = fit_language_model(
        make_documents_df(session, rows, partitions=5), stages=2, common_tokens=10
    )
    np.testing.assert_allclose(refitted.weights, model.weights, atol=1e-6)


def test_empty_training_set_yields_no_known_tokens(spark):
    empty_model = fit_language_model(
        make_documents_df(spark, []), table_bits=8, stages=1
    )
    assert score_texts(make_documents_df(spark, []), empty_model).count() == 0
    assert_rows(
        score_texts(make_documents_df(spark, [(1, "a b")]), empty_model).drop("score"),
        [(1, 3, 0, 0.0)],
    )


def test_report_beats_unigram_baseline_on_held_out_documents(spark, corpus_dir, corpus):
    report = queries.language_model_scores(spark, corpus_dir).toArrow()
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in corpus
    }
    train_texts = [text for doc_id, text in corpus if not held_out[doc_id]]
    baseline = dict(
        zip(held_out, unigram_scores(train_texts, [text for _, text in corpus]))
    )
    train_tokens = sum(
        tokens for doc_id, (tokens, _, _) in baseline.items() if not held_out[doc_id]
    )
    expected = [
        (doc_id, held_out[doc_id], n, known, train_tokens, base)
        for doc_id, (n, known, base) in baseline.items()
    ]
    assert_rows(report.drop("score"), expected)
    held_out_df = report.filter(report["held_out"]).to_pandas()
    assert (
        held_out_df.score - held_out_df.base_score
    ).sum() > 0.05 * held_out_df.n_tokens.sum()
    assert (held_out_df.score > held_out_df.base_score).mean() > 0.8


def test_training_does_not_diverge_on_single_repeated_word(spark):
    rows = [(n, f"word{n} " * 30_000) for n in range(40)]
    docs = make_documents_df(
        create_isolated_session(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}
        ),
        rows,
        partitions=1,
    )
    fitted = fit_language_model(docs, stages=1)
    mixed_docs = make_documents_df(
        spark, [(n, f"word{n} word{n} word{n} word{39 - n}") for n in range(40)]
    )
    assert all(-30 < row.score < 0 for row in score_texts(mixed_docs, fitted).collect())


def test_training_task_bounds_peak_memory_and_batch_size(spark, monkeypatch, tmp_path):
    def profile_descend(batches, layout, descend=maxent._descend):
        batch_sizes = [0]

        def record_batch_sizes():
            for batch in batches:
                batch_sizes.append(batch.nbytes)
                yield batch

        tracemalloc.start()
        yield from descend(record_batch_sizes(), layout)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        np.save(
            tmp_path / str(TaskContext.get().taskAttemptId()), [peak, max(batch_sizes)]
        )

    monkeypatch.setattr(maxent, "_descend", profile_descend)
    fitted = fit_language_model(
        make_documents_df(spark, [(n, "ba de " * 1_000) for n in range(1_200)]), 19, 2
    )
    peak, largest_batch = (
        np.max([np.load(path) for path in tmp_path.iterdir()], 0)
        / fitted.weights.nbytes
    )
    assert peak < 2.25
    assert largest_batch < 0.1


def test_ranks_order_by_count_then_token_across_chunks_buckets_and_tiles(
    strained_spark, monkeypatch
):
    for name in ("_PORTION_BYTES", "_TEXT_BYTES_PER_BUCKET"):
        monkeypatch.setattr(vocabulary, name, 4_000)
    monkeypatch.setattr(vocabulary, "_TILE_BYTES", 500)
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    texts = [generate_text(100, n) for n in range(30)] + [
        "plumless buckeroo " * 99,
        "plumless",
        "a a\x00 \xe4 z",
    ]
    texts += [
        f"long-stem-{n % 3}-{n} " * count
        for n, count in enumerate([1, 1, 1, 239, 240, 254, 255, 255, 256, 300])
    ]
    docs = make_documents_df(strained_spark, list(enumerate(texts)))
    doc_tokens = [[*text.encode().split(), b""] for text in texts]
    counts = Counter(token for tokens in doc_tokens for token in tokens)
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(counts, key=lambda token: (-counts[token], token))
        )
    }

    vocab = vocabulary.count_vocabulary(vocabulary.tokenize_texts(docs, ["doc_id"]), 40)
    assert_rows(vocab.ranked, list(ranks.items()))
    tokenized = vocabulary.tokenize_texts(docs, ["doc_id"], vocab)
    ranks_df = vocabulary.map_ranks(
        tokenized,
        vocab,
        lambda *ragged: {"ranks": to_list_array(*ragged)},
        "ranks array<bigint>",
    )
    assert [row.ranks for row in ranks_df.sort("carried").collect()] == [
        [*map(ranks.get, tokens)] for tokens in doc_tokens
    ]
