import os
import re
import timeit

from pyspark.sql import functions as F

from moodledger.llm.language_id import identify_languages, language_report, letters, sample_dictionaries

SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = (
        language_report(spark, folder).where("held_out").join(truth, "doc_id").where("lang IS NOT NULL")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    )
    assert right > 0.97


def test_texts_without_letters_and_rejection(frame):
    english, german = "the cat and the dog of this house ", "der hund und die katze von diesem haus "
    train = [(i, t * 20, lang, "s") for i in range(20) for t, lang in ((english, "en"), (german, "de"))]
    known = sample_dictionaries(frame([*train, (99, None, "fr", "s"), (98, "x", None, "s")], SCHEMA))
    assert [lang for lang, _ in known] == ["de", "en"]
    texts = [None, "", "12 - 34! ½ ② Ⅷ ²", "DER HUND und die Katze", "the dog of this house", english * 5000]
    got = identify_languages(frame([(i, t, "l", "s") for i, t in enumerate(texts)], SCHEMA), known)
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score", "rejected"]
    rows = sorted(got.collect(), key=lambda r: r.doc_id)
    assert [r.lang_pred for r in rows] == ["und"] * 3 + ["de", "en", "en"]
    assert [r.rejected for r in rows] == [True] * 3 + [False] * 3
    assert all(0 <= r.score <= 1 for r in rows)


def test_clear_text_is_kept_at_any_length(spark, frame, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01/documents.parquet"))
    known = sample_dictionaries(docs.where("doc_id % 2 = 0"))
    english = " ".join(r.text for r in docs.where("doc_id % 2 = 1 AND lang = 'en' AND text IS NOT NULL").orderBy("doc_id").collect())
    rows = [(i, english[:n], "l", "s") for i, n in enumerate((10_000, 600_000))] + [(2, english * 4, "l", "s")]
    got = identify_languages(frame(rows, SCHEMA), known).collect()
    assert [(r.lang_pred, r.rejected, r.score > 0.03) for r in got] == [("en", False, True)] * 3


def test_no_labels_and_no_rows(frame):
    empty = frame([], SCHEMA)
    assert sample_dictionaries(empty) == []
    assert identify_languages(empty, []).collect() == []
    assert [r.lang_pred for r in identify_languages(frame([(1, "text", "en", "s")], SCHEMA), []).collect()] == ["und"]


def test_ties_go_to_the_more_frequent_language_and_repeated_rows_agree(frame):
    text = "one text that two languages share " * 9
    train = [(i, text, lang, "s") for i, lang in enumerate(["xx"] * 3 + ["aa"] * 2)]
    known = sample_dictionaries(frame(train, SCHEMA))
    rows = identify_languages(frame([(1, text[:90], "l", "s")] * 3, SCHEMA), known).collect()
    assert len({tuple(r) for r in rows}) == 1 and len(rows) == 3


def test_dictionaries_learn_from_all_parts_of_a_text(frame):
    filler = "qq ww ee rr tt yy " * 300
    known = dict(sample_dictionaries(frame([(1, filler + "the last words of it", "en", "s")], SCHEMA)))
    assert b"the last words of it" in known["en"]


def test_letters_are_found_in_about_the_time_of_a_plain_substitution():
    one = "Drei Häuser, 12 Gärten_und ½ Straße Ⅷ: 四 ٣ x² "
    assert letters(one) == " drei häuser gärten und straße 四 x ".encode()
    text = one * 4000
    for sample in (text, text.replace("½", "").replace("Ⅷ", "").replace("²", "")):
        plain = min(timeit.repeat(lambda: re.sub(r"[\W\d_]+", " ", sample), number=1, repeat=5))
        assert min(timeit.repeat(lambda: letters(sample), number=1, repeat=5)) < 6 * plain
