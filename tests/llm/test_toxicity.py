"""Toxicity: words of every script, held-out accuracy, and the whole job."""

from pyspark.sql import functions as F

from vidstack.llm import toxicity
from vidstack.llm.tables import held_out
from vidstack.llm.word_prefixes import prefixes


def test_word_beginnings():
    found, before, first = prefixes("Ab ab, abc 名名")
    assert first.tolist() == [True, False, True, False, True, False, False, True, False]
    assert found[:2].tolist() == found[2:4].tolist() == found[4:6].tolist() and found[7] != found[8]
    assert before[[0, 2, 4, 7]].tolist() == [0] * 4 and before[6] == found[5] and before[8] == found[7]
    assert not len(prefixes(" ,.!")[0])


def test_tells_cyrillic_words_apart(spark):
    # Made-up labels: words of one length, of which one kind counts as toxic; endings differ from text to text.
    rows = [(i, f"ты {'дуракан' if i % 2 else 'дружище'}{'абвгд'[i % 5]} сегодня {i}", i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = table.select("toxic", (model.score(F.col("text")) >= 0.5).cast("int").alias("p")).where("toxic <> p").count()
    assert found == 0


def test_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    found = toxicity.document_toxicity(spark, root)
    assert found.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    documents = spark.read.parquet(f"{root}/documents.parquet")
    rows = (found.join(spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic"), "doc_id")
            .join(documents.select("doc_id", "lang", held_out(F.col("doc_id")).alias("apart")), "doc_id").where("held_out"))
    assert rows.where("not apart").count() == 0
    caught = {r["lang"]: r["share"] for r in rows.where("toxic = 1").groupBy("lang").agg(F.avg("predicted").alias("share")).collect()}
    assert all(caught[lang] > 0 for lang in ("de", "en", "es", "fr")) and caught["en"] > 0.85
    assert rows.where("toxic = 0").agg(F.avg("predicted")).first()[0] < 0.02
