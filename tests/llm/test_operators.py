"""Corpus operators on small made-up rows, odd ones and empty tables."""

import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from staylake.llm import causal_lm, embedding_dedup, jobs, line_dedup, minhash, packing, personal_data, quality
from staylake.llm.licences import bundled_licences, scan_licences
from staylake.llm.storage import prepare
from staylake.llm.subwords import SubwordEncoder, ranks_path

PROSE = "The quick brown fox jumps over the lazy dog while seven wise owls watch from a tall tree."
# Made-up rows: nulls, an empty text, repeats, and columns with names that the
# operators use themselves.
ROWS = [
    (1, PROSE, "en", 3, "x"),
    (1, PROSE, "en", 3, "x"),
    (2, None, None, None, None),
    (3, "", "en", None, "y"),
    (None, PROSE, "en", 4, "z"),
    (4, "word " * 30_000, "en", 5, None),
    (5, PROSE + "\nAnother line that only this one holds.", "en", 6, "x"),
]
SCHEMA = "doc_id long, text string, lang string, n_words long, kept string"


@pytest.fixture(params=["odd rows", "no rows"])
def documents(request, spark):
    prepare(spark)
    return spark.createDataFrame(ROWS if request.param == "odd rows" else [], SCHEMA)


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, sf001, documents, name, stage):
    out = stage(spark, documents, sf001)
    rows = out.collect()
    if stage is not corpus_pipeline.pack_sequences:
        assert out.columns == documents.columns
        assert len(rows) <= documents.count()
    if stage is corpus_pipeline.drop_repeated_lines and rows:
        assert sorted((r.doc_id or 0, r.text) for r in rows if r.doc_id in (2, 3, 5)) == [
            (2, None), (3, ""), (5, "Another line that only this one holds.")
        ]


@pytest.mark.parametrize("operator", [personal_data.personal_data, quality.quality_scores, minhash.near_duplicates])
def test_reports_have_one_row_per_document(documents, operator):
    assert operator(documents).count() == documents.count()


def test_repeated_rows_stay_once(spark):
    prepare(spark)
    other = "A different text stands under the same id and has nothing in common with its namesake."
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (2, other), (None, other + " More."), (None, other + " More."), (3, "Alone.")]
    left = minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == [(0, other + " More."), (1, PROSE), (2, other), (3, "Alone.")]


def test_packing_is_gapless_and_keeps_all_tokens(spark, sf001):
    rows = jobs.packed_sequences(spark, sf001).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bins, documents = defaultdict(list), defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.start, r.length))
    for pieces in bins.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(50).collect()
    for doc, text in texts:
        assert sum(n for _, n in documents[doc]) == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
    assert len(bins) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_items_over_half_a_sequence_end_the_climb(spark):
    prepare(spark)
    pieces = spark.range(300).selectExpr("id AS doc_id", "1100L AS length")
    assert packing.pack(pieces, group_pieces=40).select("sequence_id").distinct().count() == 300


def test_half_empty_sequences_of_all_groups_are_joined(spark):
    prepare(spark)
    pieces = spark.range(3000).selectExpr("id AS doc_id", "1000L AS length")
    assert packing.pack(pieces, group_pieces=10).select("sequence_id").distinct().count() == 1500


def test_packed_sequences_hold_their_tokens(spark):
    prepare(spark)
    texts = [PROSE * 9, "short", None, "", PROSE]
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc, text in enumerate(texts):
        pieces = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc)
        ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_places_alone_do_not_shuffle_the_tokens(spark):
    prepare(spark)
    packed = packing.pack_documents(spark.createDataFrame([(1, PROSE), (2, "short")], "doc_id long, text string"))
    plan = packed.drop("ids")._jdf.queryExecution().optimizedPlan().toString()
    places = plan[: plan.index("Relation")]
    assert "ids_crc32#" in places and "ids#" not in places


def test_subwords_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    own = SubwordEncoder(ranks_path())
    for text in [PROSE, " a  b\n\n c\t d \n", "it's 　x é😀\r\n", "\n", " ", "<|endoftext|> 12,5% of", "a<|endoftext|><|endoftext|>"]:
        assert np.frombuffer(own.encode_marked(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_toxicity_on_the_held_out_fold(spark, sf001):
    scores = jobs.toxicity_scores(spark, sf001).where("held_out")
    marked = scores.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").select("predicted", "toxic").collect()
    assert sum(p == t for p, t in marked) / len(marked) > 0.9


def test_vectors_equal_brute_force(spark):
    prepare(spark)
    random = np.random.default_rng(5)
    base = random.standard_normal((40, 64))
    vectors = np.concatenate([base + scale * random.standard_normal(base.shape) for scale in (0, 0.05, 0.1, 0.15, 0.25)] + [base[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 64, 1), (902, [1.0, None], 1), (903, [float("nan")] * 3, 0), (904, base[0].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(unit))[:, None] % 2 == np.arange(len(unit)) % 2)
    expected = near.sum(axis=1) - 1
    assert all(got[i] == 0 for i in range(900, 905))
    assert sum(got[i] for i in range(len(unit))) >= 0.98 * expected.sum()
    assert all(got[i] <= expected[i] for i in range(len(unit)))


def test_a_repeated_id_with_another_vector_links_too(spark):
    prepare(spark)
    a, b = np.random.default_rng(3).standard_normal((2, 64))
    rows = [(1, a.tolist(), 0), (1, b.tolist(), 0), (2, (a + 0.01).tolist(), 0), (3, (b + 0.01).tolist(), 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_copies_are_drawn_one_by_one_for_training(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "TRAINING_TEXTS", 400)
    copies = spark.range(4_000).selectExpr("id AS doc_id", "'call 12' AS text")
    assert 200 < personal_data.training_sample(copies).count() < 600


def test_patterns_equal_plain_searches():
    # Made-up contact data.
    text = "a@b.c x..y@mail-1.example.com, @no u@v 1.2.3.4 999.1.1.1 10.20.30.40.50 card 4111 1111 1111 1111 or 12-34 or +1 (017) 555-7713 +123"
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    found = personal_data.base_spans(text)
    assert [(a, b) for a, kind, b in found if kind == 0] == [m.span() for m in email.finditer(text)]
    assert [text[a:b] for a, kind, b in found if kind == 1] == ["1.2.3.4", "10.20.30.40"]
    assert [text[a:b] for a, kind, b in found if kind == 2] == ["4111 1111 1111 1111"]
    assert [text[a:b] for a, kind, b in found if kind == 3] == ["+1 (017) 555-7713"]


def test_attention_windows_count_every_token_once_and_sum_to_one():
    texts = [np.arange(n) % 7 for n in (1, 31, 32, 33, 56, 57, 200)]
    _, _, fresh, owners = causal_lm.cut_windows(texts, 9)
    assert np.bincount(owners, fresh.sum(axis=1)).tolist() == [len(t) for t in texts]
    classes, model = causal_lm.Classes(np.arange(300.0)), causal_lm.AttentionModel(300)
    one_token = sum(10 ** causal_lm.score_texts([np.array([i])], model, classes, 299)[0] for i in range(300))
    assert one_token == pytest.approx(1, abs=1e-3)


def test_attention_predicts_held_out_texts_better_than_word_counts(spark, sf001):
    # The word counts pay one fixed price for any unknown word, however long,
    # which favours them on tables of only 1,000 texts.
    total = jobs.language_model_scores(spark, sf001.replace("sf0.01", "sf0.1")).where("held_out").selectExpr("sum(score) AS score", "sum(base_score) AS base").first()
    assert total.score > total.base


def test_language_model_splits_texts_into_subwords_once(spark, monkeypatch):
    tables, keep = {}, causal_lm.stored
    monkeypatch.setattr(causal_lm, "stored", lambda df, name: tables.setdefault(name, keep(df, name)))
    documents = spark.createDataFrame([(i, None if i == 3 else f"some words of text {i}") for i in range(10)], "doc_id long, text string")
    scores = causal_lm.language_scores(documents, F.col("doc_id") % 5 == 1)
    assert {r.doc_id: r.n_tokens for r in scores.collect()} == {i: 1 if i == 3 else 6 for i in range(10)}
    # The stored ids serve scoring too, so held-out texts are among them.
    assert tables["subwords"].where("ids IS NOT NULL").count() == 10


def test_attention_slopes_point_uphill():
    random = np.random.default_rng(3)
    model, after = causal_lm.AttentionModel(40), random.dirichlet(np.ones(128), 40).astype(np.float32)
    model.parts["out"][:] = random.standard_normal(model.parts["out"].shape) * 0.3
    ids, targets, real = random.integers(0, 40, (5, 32)), random.integers(0, 128, (5, 32)), random.integers(0, 2, (5, 32)).astype(np.float32)

    def loss():
        logs = model.class_logs(model.attend(ids)[-1], ids.ravel(), after, targets.ravel())
        return -np.log(10) * (logs.astype(float) @ real.ravel()) / real.sum()

    rows, slopes = model.slopes(ids, targets, real, after)
    start, ends = model.table.copy(), np.cumsum([len(part) for part in model.parts.values()])
    for first, end in zip([0, *ends], ends):
        step = np.zeros_like(start)
        step[rows] = slopes
        step[:first] = step[end:] = 0
        size = np.sqrt((step**2).sum())
        losses = []
        for way in (0.02, -0.02):
            model.table[:] = start + way * step / size
            losses.append(loss())
        assert (losses[0] - losses[1]) / 0.04 == pytest.approx(size, rel=0.02)


def test_exponentials_of_any_size():
    for shift in (0, 500, -500):
        powers, total, top = causal_lm.exponentials(np.array([[0, 1, 2], [1, 1, 1]], np.float32) + np.float32(shift))
        assert np.log(total[:, 0]) + np.ravel(top) == pytest.approx(shift + np.log([1 + np.e + np.e**2, 3 * np.e]), rel=1e-5)
        assert (powers / total).sum(axis=1) == pytest.approx(1)


def test_quality_agrees_with_true_labels(spark, sf001):
    marked = jobs.text_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = marked.select("good", "quality").collect()
    assert sum(good == bool(quality) for good, quality in rows) / len(rows) > 0.9


def test_licences_in_other_dress(spark):
    known = bundled_licences(spark)
    mit = known.where("licence = 'MIT'").first().text
    rows = [(1, "Copyright (c) 1999 Some One\n" + mit.upper().replace("\n", " \n")), (2, mit + " More words."), (3, None), (4, "")]
    got = dict(scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).select("doc_id", "licence").collect())
    assert got == {1: "MIT", 2: None, 3: None, 4: None}


def test_licences_with_joined_paragraphs(spark):
    known = bundled_licences(spark)
    rows = [(r.licence, "\n\n".join(" ".join(p.split()) for p in re.split(r"\n\s*\n", r.text))) for r in known.collect()]
    got = scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), known).collect()
    assert {r.doc_id: r.licence for r in got} == {name: name for name, _ in rows}


def test_common_words_fit_their_bound(spark):
    counts = spark.createDataFrame([("a", 900), ("b", 500), ("c", 1), ("d", 1), ("e", 1)], "word string, n long")
    found = {most: sorted(r["word"] for r in causal_lm.common_words(counts, most).collect()) for most in (0, 1, 2, 4, 5)}
    assert found == {0: [], 1: ["a"], 2: ["a", "b"], 4: ["a", "b"], 5: ["a", "b", "c", "d", "e"]}
    assert causal_lm.common_words(counts.limit(0), 5).collect() == []


def test_columns_with_the_names_of_helpers(spark, sf001):
    prepare(spark)
    names = ["toxic", "marked", "extra_doc", "doc", "digest", "late_id", "version", "row", "_maybe"]
    table = spark.createDataFrame([(i, f"{PROSE} {i % 2}", *names) for i in range(4)], ["doc_id", "text", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, table, sf001)
        assert left.columns == table.columns and all(tuple(r)[2:] == tuple(names) for r in left.collect())


def test_a_line_goes_only_from_the_version_that_repeats_it(spark):
    prepare(spark)
    repeated = "This line stands in the first document."
    rows = [(1, repeated), (2, f"{repeated}\nOnly here, one."), (2, "Only here, two.\nOnly here, three."), (3, repeated), (4, "")]
    left = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, left)) == [(1, repeated), (2, "Only here, one."), (2, "Only here, two.\nOnly here, three."), (4, "")]


def test_licences_with_terms_of_their_own(spark):
    known = bundled_licences(spark)
    mit = known.where("licence = 'MIT'").first().text
    # Made-up terms on and after the copyright line.
    heads = ["Copyright (c) 2020 Some One, 5 Long Road\n\n", "Copyright (c) 2020 Some One. You may not sell it.\n\n", "Copyright (c) 2020 Some One\nMilitary use is forbidden.\n"]
    rows = [(i, head + mit) for i, head in enumerate(heads)]
    got = dict(scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).select("doc_id", "licence").collect())
    assert got == {0: "MIT", 1: None, 2: None}
