"""Language identification: held-out accuracy and odd texts."""

from pyspark.sql import functions as F

from hromada.llm.language_id import document_languages, fit_languages, identify_languages, keep_known_languages


def test_held_out_accuracy_and_few_rejections(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_languages(spark, folder).join(docs.select("doc_id", "lang", "text"), "doc_id")
    letters = found.where("held_out and lang is not null").where(F.col("text").rlike(r"\p{L}"))
    right, n, rejected = letters.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*"),
                                     F.avg(F.col("rejected").cast("int"))).first()
    assert n > 50 and right > 0.97 and rejected < 0.01
    assert found.count() == docs.count()


def test_odd_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = fit_languages(docs)
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 !?"), (4, "слава привіт добрий день громада бюджет видатки"), (5, "the " * 50000), (6, "½ ² Ⅷ")],
        "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and got[i].rejected for i in (1, 2, 3, 6))
    assert got[4].rejected and got[5].lang_pred == "en"
    unlabelled = odd.withColumn("lang", F.lit(None).cast("string")).withColumn("found", F.lit(1))
    assert sorted(r.doc_id for r in keep_known_languages(unlabelled).collect()) == [4, 5]
    assert keep_known_languages(unlabelled.limit(0)).columns == ["doc_id", "text", "lang", "found"]


def test_very_long_texts_of_unknown_languages_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    english = " ".join(r.text for r in docs.where("lang = 'en' and text is not null").select("text").collect())
    # A sentence made up for the test, repeated.
    foreign = "Громада затвердила бюджет на наступний рік, а видатки на освіту та дороги зросли. "
    long = spark.createDataFrame([(1, (english * (1_000_000 // len(english) + 1))), (2, foreign * 12_000)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.rejected for r in identify_languages(long, fit_languages(docs)).collect()}
    assert got == {1: False, 2: True}
