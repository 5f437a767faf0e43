"""Every stage of the corpus pipeline on small rows made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, "
          "spans string, draw string, row string, size string, document string, `class` string")
SYLLABLES = {"aa": ["ka", "ko", "ru", "mi"], "bb": ["sch", "ung", "eit", "ver"]}
STAGES = dict(corpus_pipeline.STAGES)


def made_up_text(draw, lang, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(8)
    rows = [(i, made_up_text(draw, lang), lang, "xyz"[i % 3]) for i, lang in enumerate(["aa", "bb"] * 80)]
    rows += [(200, rows[0][1] + " ka", "aa", None), (None, rows[1][1], None, "x"), (1, rows[1][1], "bb", "y"),
             (201, None, "aa", "x"), (202, "", None, None), (203, "12 34", "bb", "z"),
             (204, made_up_text(draw, "aa", 3000) + " some.one@mail.example", "aa", "z")]
    return spark.createDataFrame([(*r, len(r[1] or ""), *["extra"] * 6) for r in rows], SCHEMA)


def test_only_documents_without_a_language_go(spark, docs):
    kept = STAGES["language"](spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in docs.collect()} - {r["doc_id"] for r in kept.collect()} == {201, 202, 203}


def test_one_document_of_each_group_stays(spark, docs):
    kept = STAGES["near-duplicates"](spark, docs, "")
    ids = sorted(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns and ids == [*range(160), 201, 202, 203, 204]


def test_masking_keeps_all_rows_and_their_columns(spark, docs):
    clean = STAGES["personal data"](spark, docs, "")
    assert clean.schema.simpleString() == docs.schema.simpleString() and clean.count() == docs.count()
    masked = clean.filter("doc_id = 204").first()
    assert masked["text"].endswith(" <EMAIL>") and masked["n_chars"] == len(masked["text"])


def test_mix_repeats_whole_rows(spark, docs):
    mixed = STAGES["source mix"](spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_every_row_is_packed(spark, docs):
    pieces = STAGES["packing"](spark, docs, "").collect()
    assert sum(p["piece"] == 0 for p in pieces) == docs.count()
    assert all(p["offset"] + p["length"] <= 1024 for p in pieces)


def test_stages_take_an_empty_table(spark, docs):
    for stage in STAGES.values():
        assert stage(spark, docs.limit(0), "").count() == 0
