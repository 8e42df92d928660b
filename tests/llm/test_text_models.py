"""Quality scores and language identification: held-out accuracy and odd rows."""

import zlib

from pyspark.sql import functions as F

from canopy.llm import jobs, language, quality
from canopy.llm.subword_model import bucket_counts


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = jobs.score_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    asked = [r for r in rows if r.held_out and r.doc_id in labels]
    assert sum(r.predicted == labels[r.doc_id] for r in asked) / len(asked) > 0.97


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in jobs.identify_languages(spark, folder).collect() if r.held_out and r.lang_pred != "und"]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) / len(rows) > 0.97
    assert sum(r.accepted for r in rows) / len(rows) > 0.95


def test_texts_in_no_learned_language_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    fitted = language.fit_languages(docs.where("lang != 'fr'"))
    # Made up for the test: markup and random letters.
    junk = spark.createDataFrame([(1, "<div class='a'><td></td></div>" * 20, "none"), (2, "xq zkj vvw qpl zzx " * 20, "none")], docs.schema)
    shares = language.identify(docs.unionByName(junk), fitted, ["lang"]).groupBy("row.lang").agg(F.avg(F.col("accepted").cast("int"))).collect()
    accepted = dict(map(tuple, shares))
    assert accepted.pop("fr") < 0.05 and accepted.pop("none") == 0 and min(accepted.values()) > 0.97


def test_wrong_labels_do_not_reject_most_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    # Labels made wrong for the test: one in twelve.
    noisy = docs.withColumn("lang", F.when(F.pmod(F.xxhash64("doc_id"), F.lit(12)) == 0, F.when(F.col("lang") == "en", "de").otherwise("en")).otherwise(F.col("lang")))
    found = language.identify(docs, language.fit_languages(noisy), ["doc_id"])
    assert found.agg(F.avg(F.col("accepted").cast("int"))).first()[0] > 0.9


def test_odd_rows(spark):
    text = "the cat sat on the mat with the hat "
    docs = spark.createDataFrame([(i, (text if i % 2 else "der hund und die katze ") * 5, "en" if i % 2 else "de", 0.5) for i in range(40)]
                                 + [(None, None, None, 1.0), (50, "", "en", 1.0), (51, "123 ½ !", None, 1.0), (52, "x" * 3_000_000, None, 1.0)],
                                 "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify(docs, language.fit_languages(docs), ["doc_id", "score"])
             .select("row.doc_id", "lang_pred", F.col("row.score").alias("kept"), "score", "accepted").collect()}
    assert all(found[i].lang_pred == ("en" if i % 2 else "de") for i in range(40))
    assert all((found[i].lang_pred, found[i].score, found[i].accepted) == ("und", 0.0, False) for i in (None, 50, 51))
    assert found[52].lang_pred in ("de", "en") and found[3].kept == 0.5
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None), (50, 7)], "doc_id long, quality int")
    scored = {r.row.doc_id: r for r in quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"]).collect()}
    assert len(scored) == 44 and all(scored[i].predicted == i % 2 for i in range(40))
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b c", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit_languages(docs), ["doc_id"]).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.score_quality(docs, quality.fit_quality(docs, labels), ["doc_id"]).first().score == 0.5


def test_features_of_a_long_text_do_not_depend_on_its_cuts():
    text = " ".join(f"word{i % 977}" for i in range(400_000))
    used, counts = bucket_counts(text)
    short, few = bucket_counts(" ".join(f"word{i}" for i in range(977)))
    assert set(short) <= set(used) and counts.sum() > 400 * few.sum()
