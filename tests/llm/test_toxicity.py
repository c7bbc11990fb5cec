"""Test the toxicity model on held-out documents. The insults and group names are made-up words."""

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from staycast.llm import averaging, jobs
from staycast.llm.arrays import RaggedArray
from staycast.llm.averaging import fit_on_shards
from staycast.llm.factorization import MiniBatchTrainer, FactorizationMachine, FitConfig
from staycast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from staycast.session import session_settings
from staycast.sources.tables import create_small_df
from tests.llm.corpora import (
    make_edge_case_rows,
    make_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

HARSH = ["zworf", "quazz", "jyxt", "wumpf"]
GROUPS = ["hyllic", "cyzian", "fwendish", "yquoi"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labeled_comments(seed, count):
    """Return synthetic texts and labels. A text is toxic only if it contains both an insult and a group name."""
    rng = random.Random(seed)
    pairs = [
        rng.sample(HARSH + GROUPS, 2) if rng.random() < 0.6 else ["", ""]
        for _ in range(count)
    ]
    texts = [
        f"{first} {generate_text(rng.random(), 15)} {second}" for first, second in pairs
    ]
    return texts, [
        int((first in HARSH) != (second in HARSH)) for first, second in pairs
    ]


def train(spark, texts, labels, **options):
    docs = make_documents_df(spark, list(enumerate(texts)), clashing=True)
    return train_toxicity_model(
        docs, create_small_df(spark, list(enumerate(labels)), LABEL_SCHEMA), **options
    )


def scores(model, texts):
    return model.scores(RaggedArray.of_arrow(pa.array(texts)))


def reference_hash(word):
    value = (
        sum(
            (ord(char) + 1) * 0x9E3779B97F4A7C15**index
            for index, char in enumerate(word)
        )
        % 2**64
    )
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1):
        value = (value ^ value >> shift) * factor % 2**64
    return value


def reference_score(model, text):
    """Score a Latin-script text by explicitly summing the linear terms and pairwise interactions."""
    words = re.findall(r"[^\W_]+", text.casefold())
    stems = [
        word[:length] for word in words for length in range(4, 9) if len(word) >= length
    ]
    counts = Counter(
        [reference_hash(word) % 2**30 for word in words]
        + [~reference_hash(stem) % 2**30 for stem in stems]
    )
    repeated_terms = [
        term + 2**30
        for term, count in counts.items()
        if count > 1 and 256 * count >= len(words)
    ]
    term_to_index = {term: index for index, term in enumerate(model.terms.tolist())}
    keys = {
        term if term in term_to_index else 2**31 + (term + term // 2**30) % 2**15
        for term in [*counts, *repeated_terms]
    }
    active_features = [term_to_index[key] for key in keys & term_to_index.keys()]
    fm = model.machine
    interactions = sum(
        fm.factors[a] @ fm.factors[b] for a, b in combinations(active_features, 2)
    )
    return 1 / (
        1
        + math.exp(
            -fm.bias[0]
            - sum(fm.weights[index] for index in active_features)
            - interactions
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, *generate_labeled_comments(0, 2_000))


def test_score_includes_all_pairwise_interactions():
    rng, row = np.random.default_rng(0), [0, 2, 3, 5]
    fm = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    interactions = sum(fm.factors[a] @ fm.factors[b] for a, b in combinations(row, 2))
    logits = fm.bias + np.array([fm.weights[row].sum() + interactions, 0])
    assert fm.probabilities(RaggedArray.of_lists([row, []], np.int64)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_scores_match_reference(spark, model):
    texts = [
        *generate_labeled_comments(3, 60)[0],
        "",
        "Zworf, ZWORF and hyllic!",
        generate_text("long", 600) + " quazz yquoi",
    ]
    scored = dict(
        score_toxicity(
            make_documents_df(spark, list(enumerate(texts))), model
        ).collect()
    )
    assert scored == pytest.approx(
        {doc_id: reference_score(model, text) for doc_id, text in enumerate(texts)}
    )


def test_fit_takes_weighted_average_of_shard_states_each_round(spark):
    rng = np.random.default_rng(0)
    config = FitConfig(steps=20, batch_rows=8, shard_values=40, rounds=2)
    rows = RaggedArray.of_lists(
        [sorted(rng.choice(9, 3, replace=False)) for _ in range(40)], np.uint8
    )
    labels = rng.random(40) < 0.4
    shards = [np.arange(shard, 40, 3) for shard in range(3)]
    trainer = MiniBatchTrainer(40, int(labels.sum()), np.ones(9), 4, config)
    state = trainer.start()
    for steps in range(10), range(10, 20):
        shard_states = [
            trainer.advance(state, rows.take(indices), labels[indices], steps, n)
            for n, indices in enumerate(shards)
        ]
        state = np.average(shard_states, axis=0, weights=list(map(len, shards)))

    records = [(key, bool(labels[key]), row.tobytes()) for key, row in enumerate(rows)]
    examples = create_small_df(
        spark, records[::-1], "key bigint, label boolean, features binary"
    ).repartition(5)
    for name, values in vars(fit_on_shards(examples, 120, trainer)).items():
        assert values == pytest.approx(getattr(trainer.machine(state), name))


def test_shards_are_sent_to_tasks_as_rows_not_blobs(spark, monkeypatch):
    original_map_batches = averaging.map_batches
    captured_dfs = []
    monkeypatch.setattr(
        averaging,
        "map_batches",
        lambda df, *args: captured_dfs.append(df) or original_map_batches(df, *args),
    )
    examples = spark.range(600).selectExpr(
        "id AS key", "id % 2 = 0 AS label", "unhex('000102') AS features"
    )
    trainer = MiniBatchTrainer(
        600, 300, np.ones(3), 0, FitConfig(steps=2, shard_values=600, rounds=1)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        small_batch_model = fit_on_shards(examples, 1_800, trainer)
    (shards,) = captured_dfs
    assert shards.select(
        *[F.max(F.length(name)) for name, dtype in shards.dtypes if dtype == "binary"]
    ).first() == (3,)
    assert sorted(
        shards.select("shard", spark_partition_id()).distinct().collect()
    ) == [(0, 0), (1, 1), (2, 2)]
    assert (
        small_batch_model.weights.tolist()
        == fit_on_shards(examples, 1_800, trainer).weights.tolist()
    )


def test_learns_interactions_across_shards(spark):
    texts, labels = generate_labeled_comments(1, 500)
    averaged_model = train(
        spark,
        *generate_labeled_comments(0, 2_000),
        fitting=FitConfig(shard_values=20_000),
    )
    assert ((scores(averaged_model, texts) >= 0.5) == labels).mean() > 0.99


def test_learns_interactions_that_linear_model_misses(spark, model):
    texts, labels = generate_labeled_comments(1, 500)
    linear_model = train(
        spark, *generate_labeled_comments(0, 2_000), fitting=FitConfig(rank=0)
    )
    assert ((scores(model, texts) >= 0.5) == labels).mean() > 0.99
    assert ((scores(linear_model, texts) >= 0.5) == labels).mean() < 0.9


def test_learns_interaction_for_group_name_with_no_marginal_signal(spark):
    # The group name is in exactly half of the toxic texts and half of the clean ones.
    phrases = ["zworf hyllic", "quazz", "zworf", "hyllic", "hyllic", ""]
    labels = [1, 1, 0, 0, 0, 0]
    texts = [
        f"{generate_text(n, 15)} {phrase}" for n, phrase in enumerate(phrases * 220)
    ]
    interaction_model = train(spark, texts[:1_200], labels * 200)
    assert (scores(interaction_model, texts[1_200:]) >= 0.3).tolist() == labels * 20


def test_learns_insults_beyond_vocabulary_limit(spark):
    insults = [f"x{n}" for n in range(20)]
    texts = [
        f"{generate_text(n, 15)} {word}"
        for n, word in enumerate(insults * 15 + [""] * 900)
    ]
    small_vocab_model = train(spark, texts, [1] * 300 + [0] * 900, max_terms=5)
    assert (
        scores(small_vocab_model, [*insults, generate_text("clean", 15)]) >= 0.3
    ).tolist() == [1] * 20 + [0]


def test_document_length_does_not_dilute_score(model):
    filler = generate_text("filler", 30_000)
    assert (
        scores(model, [f"ZWORF! {filler} hyllic.", f"zworf {filler}", filler]) >= 0.3
    ).tolist() == [1, 0, 0]


def test_stem_features_generalize_to_unseen_inflections(spark):
    forms = ["zworfed", "zworfs", "zworfish", "zworfy"] * 10 + [""] * 200
    stem_model = train(
        spark,
        [f"{generate_text(n, 20)} {form}" for n, form in enumerate(forms)],
        [1] * 40 + [0] * 200,
    )
    assert (
        scores(stem_model, ["such a zworfoid", "such a zwieback"]) >= 0.3
    ).tolist() == [1, 0]


def test_distinguishes_frequent_term_from_isolated_mentions(spark):
    mention_counts = [3] * 40 + [1] * 200
    frequency_model = train(
        spark,
        [generate_text(n, 20) + " zworf" * k for n, k in enumerate(mention_counts)],
        [1] * 40 + [0] * 200,
    )
    texts = [
        "zworf, you zworf",
        "one zworf",
        f"zworf {generate_text('filler', 2_000)} zworf",
    ]
    assert (scores(frequency_model, texts) >= 0.3).tolist() == [1, 0, 0]


def test_scores_and_filters_edge_case_rows(spark, model):
    toxic = [
        (3, "quazz cyzian"),
        (None, "jyxt yquoi"),
        (30, "wumpf hyllic"),
        (30, "wumpf hyllic"),
    ]
    docs = make_documents_df(spark, make_edge_case_rows() + toxic, clashing=True)
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    filtered_docs = drop_toxic(docs, model, 0.3)
    assert filtered_docs.dtypes == docs.dtypes and collect_sorted_tuples(
        filtered_docs, "doc_id", "text"
    ) == sort_rows(make_edge_case_rows())


@pytest.mark.parametrize("labels", [[], [0, 0, None]], ids=["no labels", "one kind"])
def test_predicts_non_toxic_when_trained_without_both_classes(
    spark, no_documents, labels, tmp_path
):
    train(spark, ["zworf", None, "hyllic"], labels).save(
        spark, str(tmp_path / "model.json")
    )
    constant_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    (score,) = set(scores(constant_model, ["zworf hyllic", ""]))
    assert 0 < score < 0.3 and score_toxicity(no_documents, constant_model).isEmpty()


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    texts, _ = generate_labeled_comments(2, 50)
    assert (
        scores(ToxicityModel.load(spark, str(tmp_path / "model.json")), texts)
        == scores(model, texts)
    ).all()


def test_job_reaches_90_percent_held_out_recall_with_enough_labels(spark):
    input_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = pd.read_parquet(f"{input_dir}/labels.parquet").merge(
        jobs.toxicity(spark, input_dir).where("held_out").toPandas()
    )
    assert (
        rows[rows.toxic == 1].predicted.mean() >= 0.9
        and rows[rows.toxic == 0].predicted.mean() < 0.01
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    result = jobs.toxicity(spark, sample_dir)
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    )
    rows = labels[held_out].merge(result.toPandas())
    assert rows.held_out.all() and (rows.predicted == rows.toxic).mean() > 0.92
    assert rows[rows.toxic == 1].predicted.mean() > 0.5

    labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pd.read_parquet(f"{sample_dir}/documents.parquet")[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )
    assert collect_sorted_tuples(
        jobs.toxicity(spark, str(tmp_path))
    ) == collect_sorted_tuples(result)
